"""Writers that file report rows by report name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.sources.text import delimited_line


def write_reports(df: DataFrame, path: str, reports: Mapping[str, Sequence[str]], metrics: Sequence[str]) -> DataFrame:
    """Write each report to ``<path>/<report>`` as Parquet holding only its own dimensions and the metrics.

    The rows are computed once and staged as one table partitioned by report (``<path>/_all``); each report is then
    read back from its own partition, so the upstream plan is never rerun and a lost executor only costs the tasks
    of the write it was running. Returns the staged table.
    """
    staged_path = f"{path.rstrip('/')}/_all"
    df.write.partitionBy("report").parquet(staged_path)
    staged = df.sparkSession.read.parquet(staged_path)

    def write_one(name: str) -> None:
        (staged.where(F.col("report") == name).select(*reports[name], *metrics)
         .write.parquet(f"{path.rstrip('/')}/{name}"))

    # The per-report writes are independent small jobs; submitting them together lets the scheduler overlap them.
    with ThreadPoolExecutor(max_workers=min(len(reports), 9)) as pool:
        list(pool.map(write_one, reports))
    return staged.select(*df.columns)


def report_lines(df: DataFrame, reports: Mapping[str, Sequence[str]], metrics: Sequence[str]) -> DataFrame:
    """Each report row as (``report``, ``line``): its own dimensions then the metrics, comma-joined, null as ``null``.

    Rows whose report name is null or empty are rejected.
    """
    per_report = None
    for name, dims in reports.items():
        line = delimited_line([*dims, *metrics], ",")
        per_report = (F.when(F.col("report") == name, line) if per_report is None
                      else per_report.when(F.col("report") == name, line))
    return df.where(F.col("report").isNotNull() & (F.length("report") > 0)).select("report", per_report.alias("line"))


def write_report_lines(lines: DataFrame, path: str) -> None:
    """Write (``report``, ``line``) rows to one folder per report name (``<path>/report=<name>``) as gzip text files.

    Rows are clustered by report and adaptive execution splits a large report by size, so it is not
    written by a single task.
    """
    lines.hint("rebalance", "report").write.partitionBy("report").text(path, compression="gzip")
