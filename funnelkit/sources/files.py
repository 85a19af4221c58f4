"""What the DataFrame writers leave open: plain folder names, and the exact number of files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its own object."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()), place


def _files(system, place) -> list:
    found, listing = [], system.listFiles(place, True)
    while listing.hasNext():
        found.append(listing.next().getPath())
    return found


def write_plain_folders(df: DataFrame, root: str, folders: Sequence[str], extension: str,
                        prepare=lambda writer: writer) -> list[tuple[str, ...]]:
    """Write rows below ``root`` in folders named by the values alone: ``<a>/<b>/<file>.<extension>``.

    ``folders`` are the columns that name a row's folder (null is ``unknown``); they are not written. ``prepare`` sets
    format and options of the writer. Rows are clustered by folder, and adaptive execution splits a busy one by size.
    Spark names folders ``column=value``, so it writes into a hidden folder below ``root``, from where each file is
    renamed. File names are new in each run, so nothing is replaced. Returns the folders' values.
    """
    spark, staged = df.sparkSession, f"{root.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    named = df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for c in folders})
    writer: DataFrameWriter = prepare(named.hint("rebalance", *folders).write)
    writer.partitionBy(*folders).save(staged)
    system, place = _file_system(spark, staged)
    depth, target = len(folders), place.getParent()

    def move(file) -> tuple[str, ...] | None:
        parts = file.toString().split("/")
        values = tuple(unquote(p.split("=", 1)[1]) for p in parts[-1 - depth : -1] if "=" in p)
        if len(values) < depth:
            return None
        folder = target.suffix("/" + "/".join(values))
        system.mkdirs(folder)
        if not system.rename(file, folder.suffix(f"/{parts[-1].split('.')[0]}.{extension}")):
            raise OSError(f"could not move {file.toString()} to {folder.toString()}")
        return values

    # Only names change; a day of logs has a few thousand files.
    with ThreadPoolExecutor(16) as pool:
        moved = list(pool.map(move, _files(system, place)))
    system.delete(place, True)  # the folder this run made, now without data
    return sorted({values for values in moved if values})


def fill_up_files(spark: SparkSession, folder: str, count: int) -> None:
    """Add empty files to a text output that has fewer than ``count``, because tasks without rows write none."""
    system, place = _file_system(spark, folder)
    there = [f for f in _files(system, place) if f.getName().startswith("part-")]
    for i in range(len(there), count):
        system.create(place.suffix(f"/part-empty-{i:05}.txt"), False).close()
