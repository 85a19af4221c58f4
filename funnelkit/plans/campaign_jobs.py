"""Campaign steering jobs over the ad logs and payments."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import campaigns, clicks, journeys
from funnelkit.plans.common import ad_logs
from funnelkit.schemas import DEFAULT_TZ
from funnelkit.session import checkpoint_root, fresh_dir, read_table


def campaign_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often users see a campaign's ads and how many of them download, to set a frequency cap."""
    return campaigns.campaign_frequency(*ad_logs(spark, tables_dir))


def late_conversions(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """How many days after the request actions come in, to decide when a day's report is final."""
    return campaigns.late_conversions(read_table(spark, tables_dir, "ad_requests"), read_table(spark, tables_dir, "ad_actions"), tz)


def app_ad_returns(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """What advertising an app cost each day, next to what users paid in it."""
    tables = [read_table(spark, tables_dir, name) for name in ("ad_requests", "ad_actions", "payment_lines")]
    return campaigns.app_ad_returns(*tables, tz)


def user_visits(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """How long users browse, and which of their visits lead to a download."""
    return journeys.user_visits(*ad_logs(spark, tables_dir), gap_minutes)


def shared_download_credit(spark: SparkSession, tables_dir: str, window_hours: int = 72) -> DataFrame:
    """Downloads credited to all ads that their users saw before, to find media that prepare downloads made elsewhere."""
    return journeys.shared_download_credit(*ad_logs(spark, tables_dir), window_hours)


def keyword_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords whose searches often bring no ad, next to the price of their clicks, to decide where to bid."""
    return campaigns.keyword_opportunities(read_table(spark, tables_dir, "ad_requests"), read_table(spark, tables_dir, "keyword_daily"))


def run_click_prediction(requests: DataFrame, actions: DataFrame, day: str, model_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Learn clicks from all requests before ``day``, save the model to ``model_dir`` and score that day's requests with it.

    Without earlier requests there is no model to save, and the probabilities are null.
    """
    spark = requests.sparkSession
    checkpoint_root(spark)
    examples = clicks.request_clicks(requests, actions, tz)
    model = clicks.train_click_model(examples.where(F.col("report_date") < day))
    if model is not None:
        model.save(model_dir)
        model = PipelineModel.load(model_dir)
    scored = clicks.score_clicks(model, examples.where(F.col("report_date") == day))
    return scored.select("log_id", "clicked", "click_probability")


def click_prediction(spark: SparkSession, tables_dir: str, day: str = "2026-03-08") -> DataFrame:
    """The expected clicks of a new day's requests, so that bids can follow them."""
    return run_click_prediction(read_table(spark, tables_dir, "ad_requests"), read_table(spark, tables_dir, "ad_actions"), day,
                                fresh_dir(spark, "click-model"))
