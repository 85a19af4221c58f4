"""Input loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.session import read_table


def ad_logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The request, impression and action logs of a tables folder."""
    return (read_table(spark, tables_dir, "ad_requests"), read_table(spark, tables_dir, "ad_impressions"),
            read_table(spark, tables_dir, "ad_actions"))
