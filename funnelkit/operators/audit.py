"""Traffic audits over the ad logs: duplicates, heavy (user, IP) pairs, repeat downloaders, log reconciliation.

All audits group and count with algebraic aggregates (partial aggregation before every shuffle), so a device that
sends a large share of the traffic is reduced map-side instead of landing whole on one task.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import nonblank
from funnelkit.operators.dedup import earliest_log_rows
from funnelkit.operators.logs import dedupe_actions, first_referrals, first_requests
from funnelkit.session import broadcast_if_small, fresh_dir


def duplicate_requests(requests: DataFrame) -> DataFrame:
    """Non-null log ids seen on two or more rows, with their number of copies."""
    return (requests.where(F.col("log_id").isNotNull()).groupBy("log_id").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def repeat_downloaders(requests: DataFrame, actions: DataFrame, user: str | None = None,
                       same_app: bool = False) -> DataFrame:
    """Users whose requests led to more than one download: count, distinct apps and the '|'-joined app ids.

    Downloads are cut to one per request (the earliest), joined to the deduplicated requests, and grouped by the
    request's user (null is one group). The app list is built from counts per user and app, so its size is
    bounded by the app catalogue, not by the user's traffic. ``same_app`` keeps only users who downloaded some app
    more than once (fewer distinct apps than downloads).
    """
    downloads = first_referrals(actions.where(F.col("action_type") == 3), needed=["app_id"])
    reqs = first_requests(requests, needed=["user_id"])
    if user is not None:
        reqs = reqs.where(F.col("user_id") == user)
    joined = downloads.join(reqs, downloads["refer_log_id"] == reqs["log_id"], "inner").select("user_id", "app_id")
    per_app = joined.groupBy("user_id", "app_id").agg(F.count("*").alias("n"))
    per_user = per_app.groupBy("user_id").agg(F.sum("n").alias("downloads"), F.array_sort(F.collect_list("app_id")).alias("_apps"))
    out = per_user.where(F.col("downloads") > 1).select(
        "user_id", "downloads", F.size("_apps").cast("bigint").alias("distinct_apps"),
        F.array_join(F.transform("_apps", lambda x: x.cast("string")), "|").alias("apps"),
    )
    if same_app:
        out = out.where(F.col("distinct_apps") < F.col("downloads"))
    return out


def _pair_counts(requests: DataFrame, impressions: DataFrame) -> DataFrame:
    """Distinct requests, and distinct impressions of non-empty users, per (user, IP) pair."""
    reqs = first_requests(requests, needed=["user_id", "user_ip"])
    imps = earliest_log_rows(impressions, ["log_id"], needed=["user_id", "user_ip"], nonnull=["log_id"])
    count = lambda df, kind: (df.groupBy("user_id", "user_ip").agg(F.count("*").alias("rows"))
                              .select(F.lit(kind).alias("kind"), "*"))
    return count(reqs, "request").unionByName(count(imps.where(nonblank("user_id")), "impression"))


def _heavy(pairs: DataFrame, request_threshold: int, impression_threshold: int) -> DataFrame:
    least = F.when(F.col("kind") == "request", request_threshold).otherwise(impression_threshold)
    return pairs.where(F.col("rows") >= least)


def _rows_of_busy_pairs(df: DataFrame, threshold: int) -> DataFrame:
    """All rows of the log ids that occur in any (user, IP) pair with at least ``threshold`` rows.

    Copies only add to a pair's rows, so no other pair can reach the threshold without them, and what stays is enough
    to choose the same row of each id. Pairs are counted by hash; equal hashes only keep more rows.
    """
    rows = df.where(F.col("log_id").isNotNull()).withColumn("_pair", F.xxhash64("user_id", "user_ip"))
    busy = broadcast_if_small(rows.groupBy("_pair").count().where(F.col("count") >= threshold).select("_pair"))
    ids = broadcast_if_small(rows.join(busy, "_pair", "left_semi").select("log_id").distinct())
    return df.join(ids, "log_id", "left_semi")


def heavy_hitters(requests: DataFrame, impressions: DataFrame, request_threshold: int = 10_000,
                  impression_threshold: int = 5_000) -> DataFrame:
    """(user, IP) pairs with at least ``request_threshold`` distinct requests, or, among non-empty users, at least
    ``impression_threshold`` distinct impressions. Only rows that can belong to such a pair are deduplicated."""
    pairs = _pair_counts(_rows_of_busy_pairs(requests, request_threshold),
                         _rows_of_busy_pairs(impressions, impression_threshold))
    return _heavy(pairs, request_threshold, impression_threshold)


def heavy_hitters_by_share(requests: DataFrame, impressions: DataFrame, share: float = 0.01) -> DataFrame:
    """``heavy_hitters`` with thresholds set to ``share`` of the day's deduplicated requests and impressions.

    The counts per pair are staged once as a table. Their two totals are read back as numbers; the thresholds are the
    smallest counts reaching the share (at least 1), so the audit adapts to the size of the day.
    """
    spark = requests.sparkSession
    folder = fresh_dir(spark, "pair-counts")
    _pair_counts(requests, impressions).write.parquet(folder)
    pairs = spark.read.parquet(folder)
    totals = {r["kind"]: r["total"] for r in pairs.groupBy("kind").agg(F.sum("rows").alias("total")).collect()}
    least = [max(1, math.ceil(share * totals.get(kind, 0))) for kind in ("request", "impression")]
    return _heavy(pairs, *least)


def log_profile(requests: DataFrame, impressions: DataFrame, actions: DataFrame) -> DataFrame:
    """Per log: all rows, distinct non-null ids, null ids, and (actions only) rows of unknown or null type."""
    def profile(df: DataFrame, kind: str, unknown) -> DataFrame:
        return df.agg(
            F.lit(kind).alias("kind"),
            F.count("*").alias("rows"),
            F.count_distinct("log_id").alias("distinct_ids"),
            F.count_if(F.col("log_id").isNull()).alias("null_ids"),
            unknown.alias("unknown_types"),
        )
    known = F.col("action_type").isin(1, 2, 3, 4)
    return (profile(requests, "request", F.lit(0).cast("bigint"))
            .unionByName(profile(impressions, "impression", F.lit(0).cast("bigint")))
            .unionByName(profile(actions, "action", F.count_if(~F.coalesce(known, F.lit(False))))))


def reconcile_logs(requests: DataFrame, impressions: DataFrame) -> DataFrame:
    """Request ids against impression referrals: how many are in both, in requests only and in impressions only."""
    a = requests.where(F.col("log_id").isNotNull()).select(F.col("log_id").alias("k"), F.lit(1).alias("in_a")).distinct()
    b = (impressions.where(nonblank("refer_log_id")).select(F.col("refer_log_id").alias("k"), F.lit(1).alias("in_b"))
         .distinct())
    both = a.join(b, "k", "full")
    return both.agg(
        F.count_if(F.col("in_a").isNotNull() & F.col("in_b").isNotNull()).alias("in_both"),
        F.count_if(F.col("in_a").isNotNull() & F.col("in_b").isNull()).alias("requests_only"),
        F.count_if(F.col("in_a").isNull() & F.col("in_b").isNotNull()).alias("impressions_only"),
    )


def heavy_user_conversions(requests: DataFrame, actions: DataFrame, threshold: int = 10_000) -> DataFrame:
    """Heavy requesting (user, IP) pairs with the downloads and installs that user made (0 when none)."""
    reqs = first_requests(requests, needed=["user_id", "user_ip"])
    heavy = (reqs.groupBy("user_id", "user_ip").agg(F.count("*").alias("requests"))
             .where(F.col("requests") >= threshold))
    kept = dedupe_actions(actions, needed=["user_id"])
    conv = (kept.where(F.col("user_id").isNotNull() & F.col("action_type").isin(3, 4)).groupBy("user_id")
            .agg(F.count_if(F.col("action_type") == 3).alias("downloads"),
                 F.count_if(F.col("action_type") == 4).alias("installs")))
    out = heavy.join(conv, "user_id", "left")
    return out.select("user_id", "user_ip", "requests",
                      F.coalesce("downloads", F.lit(0)).alias("downloads"),
                      F.coalesce("installs", F.lit(0)).alias("installs"))


def combined_activity(requests: DataFrame, actions: DataFrame, threshold: int = 10_000) -> DataFrame:
    """Users whose deduplicated requests and actions together reach ``threshold``."""
    reqs = first_requests(requests, needed=["user_id"]).select("user_id", F.lit(1).alias("r"), F.lit(0).alias("a"))
    acts = dedupe_actions(actions, needed=["user_id"]).select("user_id", F.lit(0).alias("r"), F.lit(1).alias("a"))
    both = reqs.unionByName(acts).where(F.col("user_id").isNotNull())
    per_user = both.groupBy("user_id").agg(F.sum("r").cast("bigint").alias("requests"),
                                           F.sum("a").cast("bigint").alias("actions"))
    return (per_user.withColumn("total", F.col("requests") + F.col("actions"))
            .where(F.col("total") >= threshold))


def merge_value_sets(df: DataFrame, keys: list[str], col: str, sums: dict[str, str], out: str = "values",
                     sep: str = ",") -> DataFrame:
    """Per key: sums of numeric columns, plus the sorted union of the ``sep``-separated items of ``col``.

    ``sums`` maps output names to input columns (nulls count as 0). Equal lists of a key are merged before they are split, and
    items are deduplicated per (key, item) before they are gathered, so a key's set is bounded by its distinct items, not its
    row count; empty items are dropped, nothing is trimmed or case-folded, and order is by code point. Keys whose rows list
    nothing get an empty set.
    """
    totals = ["_rows", *sums]
    lists = df.groupBy(*keys, F.col(col).alias("_list")).agg(
        F.count("*").alias("_rows"), *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(name) for name, c in sums.items()])
    # Each list becomes an entry without an item, which carries its sums, and one entry per item.
    of_list = F.struct(F.lit(None).cast("string").alias("_item"), *totals)
    items = F.filter(F.split(F.coalesce("_list", F.lit("")), re.escape(sep), -1), lambda i: F.length(i) > 0)
    of_items = F.transform(items, lambda i: F.struct(i.alias("_item"), *[F.lit(0).cast("bigint").alias(t) for t in totals]))
    entries = lists.select(*keys, F.explode(F.concat(F.array(of_list), of_items)).alias("_entry")).select(*keys, "_entry.*")
    summed = [F.sum(t).alias(t) for t in totals]
    return entries.groupBy(*keys, "_item").agg(*summed).groupBy(*keys).agg(*summed, F.array_sort(F.collect_list("_item")).alias(out))


def device_app_sets(requests: DataFrame) -> DataFrame:
    """Per user: deduplicated requests, bid sum, and the sorted union of the packages listed on their requests."""
    reqs = first_requests(requests, needed=["user_id", "strategy_price", "device_apps"])
    merged = merge_value_sets(reqs, ["user_id"], "device_apps", {"bid_amount": "strategy_price"}, out="apps")
    return merged.select("user_id", F.col("_rows").alias("requests"), "bid_amount", "apps",
                         F.size("apps").alias("n_apps"))


def most_frequent_user(requests: DataFrame) -> str | None:
    """The non-null user id on the most request rows (ties: the smallest). A top-1 over the per-user counts."""
    top = (requests.where(F.col("user_id").isNotNull()).groupBy("user_id").count()
           .orderBy(F.col("count").desc(), F.col("user_id").asc()).limit(1).collect())
    return top[0]["user_id"] if top else None


def top_k(df: DataFrame, cols: list[str], k: int = 3) -> DataFrame:
    """The ``k`` largest tuples of ``cols`` in descending lexicographic order, nulls lowest.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own top ``k`` and only those are merged.
    """
    return df.select(*cols).orderBy(*[F.col(c).desc_nulls_last() for c in cols]).limit(k)


def preview(df: DataFrame, cols: list[str], n: int = 20, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a projection, for inspection; with ``order``, the first by those columns."""
    out = df.select(*cols)
    if order:
        out = out.orderBy(*order)
    return out.limit(n)


def preview_sql(df: DataFrame, view: str, cols: list[str], n: int = 20) -> DataFrame:
    """The same preview written in SQL against a temporary view of ``df`` named ``view``."""
    df.createOrReplaceTempView(view)
    quoted = ", ".join(f"`{c}`" for c in cols)
    return df.sparkSession.sql(f"SELECT {quoted} FROM `{view}` LIMIT {int(n)}")
