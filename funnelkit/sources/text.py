"""Line-oriented text: reading lines, positional splits, unquoted delimited output, keyed files, compaction."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions import split_keep
from funnelkit.sources.files import fill_up_files


def delimited_line(columns: Sequence[str | Column], sep: str = ",") -> Column:
    """Unquoted ``sep``-joined text of the columns; nulls print as ``null``, numbers in plain decimal.

    Values are not escaped, so a separator inside a value is not protected (the format of the exports).
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("null")) for c in columns]
    return F.concat_ws(sep, *parts)


def read_lines(spark: SparkSession, paths: str | Sequence[str], with_path: bool = False,
               recursive: bool = False, line_end: str | None = None) -> DataFrame:
    """One row per text line of the files (``value``); ``with_path`` adds the file each line came from.

    ``recursive`` reads every file below the given folders, without treating subfolders as partitions. Lines end at a
    line break, or only at ``line_end``.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    reader = reader.option("lineSep", line_end) if line_end else reader
    df = reader.text(paths if isinstance(paths, str) else list(paths))
    if with_path:
        df = df.select(F.col("_metadata.file_path").alias("path"), F.col("value"))
    return df


def read_small_files(spark: SparkSession, path: str, target_bytes: int = 102_400_000,
                     open_cost_bytes: int = 4 * 1024 * 1024) -> DataFrame:
    """Read many small text files as (``path``, ``line``), packed into input splits of at most ``target_bytes``.

    The file source bins whole small files into one split up to ``spark.sql.files.maxPartitionBytes``; the
    per-file open cost keeps a split from collecting thousands of tiny files. Lines are never split or merged.
    Split sizes are session settings, read when the scan is planned (per-read options do not change them), so the scan
    gets a session of its own and the caller's settings stay as they are.
    """
    packing = spark.newSession()
    packing.conf.set("spark.sql.files.maxPartitionBytes", str(target_bytes))
    packing.conf.set("spark.sql.files.openCostInBytes", str(open_cost_bytes))
    return read_lines(packing, path, with_path=True, recursive=True).withColumnRenamed("value", "line")


def split_fields(df: DataFrame, col: str, sep: str, layout: Sequence[str] | dict[int, str]) -> DataFrame:
    """Split ``col`` on a literal separator (no quote handling, trailing empties kept) and name fields by position.

    ``layout`` is a list of names for positions 0.. or a mapping position -> name; a missing field is null.
    ``n_fields`` is the field count.
    """
    named = dict(enumerate(layout)) if not isinstance(layout, dict) else layout
    fields = split_keep(col, sep)
    return df.select(
        *[c for c in df.columns if c != col],
        *[F.get(fields, i).alias(name) for i, name in sorted(named.items())],
        F.size(fields).alias("n_fields"),
    )


def read_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str,
                   layout: Sequence[str] | dict[int, str], with_path: bool = False) -> DataFrame:
    """Read delimited text files into named columns by position, without quote handling.

    Trailing empty fields are kept and a missing field is null, so short and long rows stay visible (``n_fields``)
    for validation instead of being padded or rejected by a CSV parser.
    """
    lines = read_lines(spark, paths, with_path=with_path)
    return split_fields(lines, "value", sep, layout)


def write_delimited(df: DataFrame, path: str, sep: str = ",", columns: Sequence[str] | None = None, compression: str = "none") -> None:
    """Write rows as unquoted ``sep``-joined text lines, nulls printed as ``null``."""
    df.select(delimited_line(columns or df.columns, sep).alias("value")).write.text(path, compression=compression)


def write_by_key(df: DataFrame, key: str, value: str, path: str, keys: Sequence[str] | None = None, compression: str = "none") -> None:
    """Route each row to a folder named after its key (``<path>/_key=<value>``); lines are key, tab, value.

    Each task writes its own files, so keys never collide on a file name; rows are clustered by key, and
    adaptive execution splits a large key by size. Empty or null keys are rejected because the file layout cannot
    name them.

    If all ``keys`` are known and fit as folder names, each is written by itself from its own rows of ``df``, without a shuffle.
    """
    rows = df.where(F.col(key).isNotNull() & (F.length(F.col(key).cast("string")) > 0))
    lines = rows.select(F.col(key).cast("string").alias("_key"),
                        F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))
    if keys is None:
        lines.hint("rebalance", "_key").write.partitionBy("_key").text(path, compression=compression)
        return

    def write_one(name: str) -> None:
        lines.where(F.col("_key") == name).select("value").write.text(f"{path}/_key={name}", compression=compression)

    with ThreadPoolExecutor(max_workers=max(1, min(len(keys), 9))) as pool:
        list(pool.map(write_one, keys))


def compact_files(df: DataFrame, path: str, n: int, col: str = "line") -> None:
    """Rewrite the lines of ``df`` as exactly ``n`` text files (line order is not kept).

    A round-robin repartition spreads lines evenly over the ``n`` output tasks (AQE keeps an explicit
    partition count). With very few lines some files are empty.
    """
    df.select(F.col(col).alias("value")).repartition(n).write.text(path)
    fill_up_files(df.sparkSession, path, n)
