"""Text operators: word counts, token totals, record classes, and keyed vector sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import classify_record, split_drop_trailing, split_keep


def decode_utf8(col: str | Column) -> Column:
    """Binary message bytes as UTF-8 text."""
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each token, splitting on single spaces the way ``String.split(" ")`` does.

    Trailing empty tokens are dropped, inner and leading ones kept, an empty line is one empty token; case, tabs and
    accents are part of a word. Counting combines partially, so frequent words are summed map-side.
    """
    words = lines.select(F.explode(split_drop_trailing(F.col(col), " ")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("count"))


def token_total(lines: DataFrame, col: str = "value") -> DataFrame:
    """Total pieces over all lines when split on every single space, all empty pieces included."""
    return lines.agg(F.coalesce(F.sum(F.size(split_keep(F.col(col), " "))), F.lit(0)).cast("bigint").alias("total"))


def classify_records(df: DataFrame, col: str = "value") -> DataFrame:
    """Adds ``record_class`` (report_ab, report_bc or report_error) to each record."""
    return df.withColumn("record_class", classify_record(F.col(col)))


def fan_out_keys(df: DataFrame, key: str, n: int, out: str = "key") -> DataFrame:
    """Copy each row ``n`` times with the suffixes 1..n appended to its key (key salting).

    Beyond ten copies a ``-`` stands before the suffix, so keys that end in digits stay apart.
    """
    mark = "-" if n > 10 else ""
    salted = df.withColumn("_salt", F.explode(F.sequence(F.lit(1), F.lit(n))))
    return salted.withColumn(out, F.concat(F.col(key), F.lit(mark), F.col("_salt").cast("string"))).drop("_salt")


def vector_sum(df: DataFrame, key: str, vec: str, out: str = "sums") -> DataFrame:
    """Element-wise sums of numeric arrays per key, cut to the shortest array of the key.

    Arrays are exploded to (key, position) cells and summed with partial aggregation; the per-key result holds at
    most the shortest vector's length, so no group gathers more than one vector's worth of values.
    """
    cells = df.select(key, F.size(vec).alias("_n"), F.posexplode(vec).alias("_pos", "_v"))
    shortest = df.groupBy(key).agg(F.min(F.size(vec)).alias("_min"))
    sums = cells.groupBy(key, "_pos").agg(F.sum("_v").cast("bigint").alias("_s"))
    kept = sums.join(shortest, key).where(F.col("_pos") < F.col("_min"))
    gathered = kept.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_pos", "_s"))).alias("_cells"))
    empty = shortest.where(F.col("_min") <= 0).select(key, F.array().cast("array<bigint>").alias(out))
    return gathered.select(key, F.transform("_cells", lambda c: c["_s"]).alias(out)).unionByName(empty)
