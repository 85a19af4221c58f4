"""Traffic audit jobs over the Parquet ad logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import audit
from funnelkit.operators.logs import slice_logs
from funnelkit.plans.common import ad_logs
from funnelkit.session import read_table


def repeat_downloaders(spark: SparkSession, tables_dir: str, user: str | None = None,
                       same_app: bool = False) -> DataFrame:
    """Users with more than one download, their distinct apps and the app list."""
    requests, actions = read_table(spark, tables_dir, "ad_requests"), read_table(spark, tables_dir, "ad_actions")
    return audit.repeat_downloaders(requests, actions, user, same_app)


def duplicate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request log ids that occur more than once, with their copies."""
    requests = read_table(spark, tables_dir, "ad_requests")
    return audit.duplicate_requests(requests)


def heavy_hitters(spark: SparkSession, tables_dir: str, request_threshold: int = 10_000,
                  impression_threshold: int = 5_000) -> DataFrame:
    """(user, IP) pairs with unusually many deduplicated requests or impressions."""
    requests, impressions = (read_table(spark, tables_dir, "ad_requests"),
                             read_table(spark, tables_dir, "ad_impressions"))
    return audit.heavy_hitters(requests, impressions, request_threshold, impression_threshold)


def heavy_hitters_by_share(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """(user, IP) pairs holding at least ``share`` of the deduplicated requests, or of the impressions of
    identified users."""
    requests, impressions = (read_table(spark, tables_dir, "ad_requests"),
                             read_table(spark, tables_dir, "ad_impressions"))
    return audit.heavy_hitters_by_share(requests, impressions, share)


def log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts before and after dedup per log, and actions of unknown type."""
    return audit.log_profile(*ad_logs(spark, tables_dir))


def reconcile_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids against impression referrals."""
    requests, impressions = (read_table(spark, tables_dir, "ad_requests"),
                             read_table(spark, tables_dir, "ad_impressions"))
    return audit.reconcile_logs(requests, impressions)


def heavy_user_conversions(spark: SparkSession, tables_dir: str, threshold: int = 10_000) -> DataFrame:
    """Heavy requesting pairs with their user's downloads and installs."""
    requests, actions = read_table(spark, tables_dir, "ad_requests"), read_table(spark, tables_dir, "ad_actions")
    return audit.heavy_user_conversions(requests, actions, threshold)


def combined_activity(spark: SparkSession, tables_dir: str, threshold: int = 10_000) -> DataFrame:
    """Users whose requests and actions together reach the threshold."""
    requests, actions = read_table(spark, tables_dir, "ad_requests"), read_table(spark, tables_dir, "ad_actions")
    return audit.combined_activity(requests, actions, threshold)


def device_app_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: requests, bid sum and the union of installed packages."""
    requests = read_table(spark, tables_dir, "ad_requests")
    return audit.device_app_sets(requests)


def slice_user_requests(spark: SparkSession, tables_dir: str, user: str | None = None, **equals) -> DataFrame:
    """One user's raw request rows; without ``user``, the most frequent user's."""
    requests = read_table(spark, tables_dir, "ad_requests")
    if user is None:
        user = audit.most_frequent_user(requests)
    if user is None:
        return requests.where(F.lit(False))
    return slice_logs(requests, user_id=user, **equals)


def top_log_ids(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` largest (log id, app id) request tuples."""
    requests = read_table(spark, tables_dir, "ad_requests")
    return audit.top_k(requests, ["log_id", "app_id"], k)


def preview_requests(spark: SparkSession, tables_dir: str, n: int = 20,
                     cols: tuple[str, ...] = ("log_id", "user_id", "campaign_id")) -> DataFrame:
    """The first ``n`` rows of a request projection."""
    requests = read_table(spark, tables_dir, "ad_requests")
    return audit.preview(requests, list(cols), n)
