"""Live attribution: link impressions and actions to their ad requests while the three logs arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelkit.functions import nonblank
from funnelkit.schemas import ACTION_CLICK, ACTION_DOWNLOAD, ACTION_HOME, ACTION_INSTALL
from funnelkit.streaming.jobs import read_batches, start, write_batch

LINK_COLUMNS = ["log_id", "campaign_id", "media_id", "stage", "pay_amount"]


def attribution_links(requests: DataFrame, impressions: DataFrame, actions: DataFrame, hours: int = 24,
                      late_days: int = 8) -> DataFrame:
    """Links between requests and the impressions and actions that refer to them at most ``hours`` later.

    A stream-stream join with time bounds on both sides. Each log may be up to ``late_days`` behind the newest row read,
    in any order; older rows may be dropped. A request leaves the state once no impression or action in time can still
    come, an impression or action once no request can. Rows without an id or a time after 1970 began match nothing. Repeated links are
    dropped while the first one is in reach of the watermark; ``read_links`` removes the rest.
    """
    time = F.timestamp_millis("log_ts").alias("event_time")
    stages = {ACTION_CLICK: "click", ACTION_HOME: "home", ACTION_DOWNLOAD: "download", ACTION_INSTALL: "install"}
    stage = F.lit(None).cast("string")
    for code, name in stages.items():
        stage = F.when(F.col("action_type") == code, name).otherwise(stage)
    paid = F.when(F.col("action_type") == ACTION_DOWNLOAD, F.coalesce("pay_price", F.lit(0))).otherwise(0).cast("bigint")
    seen = impressions.select("refer_log_id", time, F.lit("impression").alias("stage"), F.lit(0).cast("bigint").alias("pay_amount"))
    done = actions.select("refer_log_id", time, stage.alias("stage"), paid.alias("pay_amount")).where(F.col("stage").isNotNull())
    # Rows exactly as old as the limit still count, and a watermark drops what is not newer than itself.
    late = f"{late_days * 86400 + 1} seconds"
    events = seen.unionByName(done).where(nonblank("refer_log_id") & F.col("event_time").isNotNull()).withWatermark("event_time", late)
    asked = (requests.where(nonblank("log_id") & F.col("log_ts").isNotNull())
             .select("log_id", "campaign_id", "media_id", F.timestamp_millis("log_ts").alias("request_time"))
             .withWatermark("request_time", late))
    in_time = F.col("event_time").between(F.col("request_time"), F.col("request_time") + F.expr(f"INTERVAL {hours} HOURS"))
    links = asked.join(events, (F.col("log_id") == F.col("refer_log_id")) & in_time).select(*LINK_COLUMNS, "event_time")
    return links.dropDuplicatesWithinWatermark(LINK_COLUMNS)


def run_attribution(requests: DataFrame, impressions: DataFrame, actions: DataFrame, output: str, checkpoint: str,
                    trigger: dict | None = None, hours: int = 24, late_days: int = 8) -> StreamingQuery:
    """Write new links after every batch; a restarted job goes on from its checkpoint."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    links = attribution_links(requests, impressions, actions, hours, late_days)
    return start(links.writeStream.foreachBatch(publish), checkpoint, trigger)


def read_links(spark: SparkSession, output: str) -> DataFrame:
    """The distinct links that the job has written so far."""
    return read_batches(spark, output).select(*LINK_COLUMNS).distinct()
