"""Log enrichment: attach each action or impression to its request and write both as comma-joined text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.logs import backfill_log_time, enrich_events
from funnelkit.schemas import DEFAULT_TZ, LOG_COLUMNS, LOG_SCHEMA
from funnelkit.session import fresh_dir, read_table
from funnelkit.sources.logs import read_avro_logs, store_collected_logs
from funnelkit.sources.text import write_delimited


def write_enriched(events: DataFrame, requests: DataFrame, output_dir: str, tz: str = DEFAULT_TZ,
                   with_requests: bool = False) -> DataFrame:
    """Enrich ``events`` with their requests and write them under ``<output_dir>/enriched`` as comma-joined gzip text.

    The enriched rows are computed once into a Parquet table (``<output_dir>/table``), from which the text is
    written; ``with_requests`` also writes every request row, time-backfilled, under ``<output_dir>/requests``.
    Returns the enriched table.
    """
    spark = events.sparkSession
    table = f"{output_dir.rstrip('/')}/table"
    enrich_events(events, requests, tz).write.parquet(table)
    enriched = spark.read.parquet(table).select(*LOG_COLUMNS)
    write_delimited(enriched, f"{output_dir.rstrip('/')}/enriched", ",", LOG_COLUMNS, "gzip")
    if with_requests:
        write_delimited(backfill_log_time(requests, tz), f"{output_dir.rstrip('/')}/requests", ",", LOG_COLUMNS, "gzip")
    return enriched


def run_action_enrichment(spark: SparkSession, avro_root: str, output_dir: str, day: str = "*",
                          tz: str = DEFAULT_TZ) -> DataFrame:
    """The daily enrichment job: read one day (``yyyyMMdd``, or a glob) of the collectors' request and action logs, write
    the enriched actions and the backfilled requests as comma-joined text."""
    requests, actions = (read_avro_logs(spark, avro_root, kind, day) for kind in ("match", "action"))
    return write_enriched(actions, requests, output_dir, tz, with_requests=True)


def enrich_collected_days(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The JSON feed stored as the collectors' Avro files, then each day enriched by itself.

    A day has only the requests and actions of its own folders, so it does not change when other days come or go. Days
    that lack one of the two logs have nothing to attach.
    """
    root, output = fresh_dir(spark, "collected-logs"), fresh_dir(spark, "enriched-days")
    stored = store_collected_logs(read_table(spark, tables_dir, "raw_log_lines"), root)
    both = sorted({day for kind, day in stored if kind == "match"} & {day for kind, day in stored if kind == "action"})
    days = [run_action_enrichment(spark, root, f"{output}/{day}", day, tz).select(F.lit(day).alias("day"), *LOG_COLUMNS) for day in both]
    none = spark.createDataFrame([], LOG_SCHEMA).select(F.lit("").alias("day"), *LOG_COLUMNS)
    return reduce(DataFrame.unionByName, days or [none])


def enrich_action_logs(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Actions attached to their requests, from the Parquet logs; written as text and returned as a table."""
    requests, actions = read_table(spark, tables_dir, "ad_requests"), read_table(spark, tables_dir, "ad_actions")
    return write_enriched(actions, requests, fresh_dir(spark, "enriched-actions"), tz, with_requests=True)


def enrich_impression_logs(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Impressions attached to their requests, from the Parquet logs; written as text and returned as a table."""
    requests, impressions = (read_table(spark, tables_dir, "ad_requests"),
                             read_table(spark, tables_dir, "ad_impressions"))
    return write_enriched(impressions, requests, fresh_dir(spark, "enriched-impressions"), tz)
