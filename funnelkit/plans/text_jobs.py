"""Text jobs over the message log and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import text
from funnelkit.session import read_table
from funnelkit.sources.text import read_lines


def topic_lines(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Non-null message values of one topic, decoded as UTF-8, as ``value``."""
    msgs = read_table(spark, tables_dir, "feed_messages")
    return (msgs.where((F.col("topic") == topic) & F.col("value").isNotNull())
            .select(text.decode_utf8("value").alias("value")))


def word_count_files(spark: SparkSession, paths: str | list[str], line_end: str | None = None) -> DataFrame:
    """Word count over text files, one line per row (see ``read_lines``)."""
    return text.word_count(read_lines(spark, paths, line_end=line_end))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over the lines of the ``words`` topic."""
    return text.word_count(topic_lines(spark, tables_dir, "words"))


def token_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total space-separated tokens of the ``words`` topic, empty tokens included."""
    return text.token_total(topic_lines(spark, tables_dir, "words"))


def classify_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ``report`` message's partition, offset and record class."""
    msgs = read_table(spark, tables_dir, "feed_messages").where(F.col("topic") == "report")
    return text.classify_records(msgs.select("partition", "offset", text.decode_utf8("value").alias("value"))).select(
        "partition", "offset", "record_class")


def fan_out_vector_sums(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """[bid, deal] price vectors summed per ad source, spread over ``n`` salted keys.

    Every salted copy of a source carries the same rows, so the sums are computed once per source (partial
    aggregation keeps a dominant source cheap) and the ``n`` keys are fanned out afterwards: the same result as
    salting first, with ``n`` times less data shuffled.
    """
    reqs = read_table(spark, tables_dir, "ad_requests").where(F.col("ad_source_id").isNotNull())
    vectors = reqs.select("ad_source_id", F.array(F.coalesce("strategy_price", F.lit(0)),
                                                  F.coalesce("deal_price", F.lit(0))).alias("vec"))
    sums = text.vector_sum(vectors, "ad_source_id", "vec")
    return text.fan_out_keys(sums, "ad_source_id", n).select("key", "sums")
