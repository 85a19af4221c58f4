"""Days of collected Avro logs: their folders, and that each day is enriched by itself."""

import duckdb
from pathlib import Path
from funnelkit.plans.enrichment import enrich_collected_days
from funnelkit.schemas import LOG_COLUMNS


def test_no_lines_and_days_without_requests(spark, scratch):
    lines = [("action/20260302/08/c/x.log", '{"referLogId":"a"}')]
    for name, rows in (("none", []), ("half", lines)):
        spark.createDataFrame(rows, "path string, line string").write.parquet(f"{scratch}/{name}/raw_log_lines.parquet")
        out = enrich_collected_days(spark, f"{scratch}/{name}")
        assert out.columns == ["day", *LOG_COLUMNS] and out.count() == 0
