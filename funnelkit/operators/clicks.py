"""Expected clicks: a logistic regression over what is known when an ad is requested."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import local_date
from funnelkit.operators.logs import first_requests
from funnelkit.schemas import ACTION_CLICK, DEFAULT_TZ

# Request columns that the model knows, each value of which has its own weight.
CLICK_FEATURES = ["is_matched", "cheat_type", "user_os", "campaign_id", "creative_id", "media_id", "ad_pos_id"]


def request_clicks(requests: DataFrame, actions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each request with its date, its features and whether any click refers to it. Requests without a time are left out."""
    clicks = actions.where((F.col("action_type") == ACTION_CLICK) & F.col("refer_log_id").isNotNull()).select(
        F.col("refer_log_id").alias("log_id"), F.lit(1).alias("clicked")).distinct()
    asked = first_requests(requests, needed=["log_ts", *CLICK_FEATURES]).where(F.col("log_ts").isNotNull())
    return asked.join(clicks, "log_id", "left").select(
        "log_id", local_date("log_ts", tz).alias("report_date"), *CLICK_FEATURES, F.coalesce("clicked", F.lit(0)).alias("clicked"))


def train_click_model(examples: DataFrame, caution: float = 10.0) -> PipelineModel | None:
    """A model of ``clicked`` from all ``examples``, or None if there are none.

    Equal examples are merged into one weighted row first, so training passes over combinations of values, not over requests.
    ``caution`` keeps values that occur rarely near the usual share of clicks, the same at every number of examples.
    """
    merged = examples.groupBy(*CLICK_FEATURES, "clicked").agg(F.count("*").cast("double").alias("weight")).checkpoint()
    total = merged.agg(F.sum("weight")).first()[0]
    if not total:
        return None
    hasher = FeatureHasher(inputCols=CLICK_FEATURES, categoricalCols=CLICK_FEATURES, outputCol="features")
    regression = LogisticRegression(labelCol="clicked", weightCol="weight", regParam=caution / total, standardization=False, maxIter=50)
    return Pipeline(stages=[hasher, regression]).fit(merged)


def score_clicks(model: PipelineModel | None, requests: DataFrame) -> DataFrame:
    """``requests`` with their ``click_probability``, which is never quite 0 or 1; null without a model."""
    if model is None:
        return requests.withColumn("click_probability", F.lit(None).cast("double"))
    likely = vector_to_array("probability")[1]
    scored = model.transform(requests).withColumn("click_probability", F.least(F.greatest(likely, F.lit(1e-6)), F.lit(1 - 1e-6)))
    return scored.select(*requests.columns, "click_probability")
