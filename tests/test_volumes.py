"""How much the report jobs sort, shuffle and write for each request."""

from pathlib import Path

from pyspark.sql import functions as F

from funnelkit.operators import audit, funnel
from funnelkit.operators.logs import first_requests
from funnelkit.plans import daily_reports, enrichment
from funnelkit.plans.common import ad_logs
from funnelkit.schemas import LOG_SCHEMA, REPORTS
from funnelkit.sources.reports import write_report_lines


def log(spark, rows):
    """A log table of made-up rows, given as dicts."""
    return spark.createDataFrame([tuple(r.get(name) for name in LOG_SCHEMA.names) for r in rows], LOG_SCHEMA)


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_repeated_requests_are_sorted(spark):
    rows = log(spark, [dict(log_id=str(i % 9), log_ts=i, user_id=f"u{i}") for i in range(10)])
    first = first_requests(rows, needed=["user_id"])
    assert "LeftAnti" in plan(first) and "LeftSemi" in plan(first).split("Window", 1)[1]
    assert sorted(tuple(r) for r in first.collect()) == [(str(i), f"u{i}") for i in range(9)]


def test_detail_rows_are_stored_once_and_filed_as_compressed_text(spark, odd, scratch):
    out = f"{scratch}/detail-volumes"
    rows = daily_reports.run_detail_rows(spark, odd, out)
    assert spark.read.parquet(f"{out}/_rows").count() * 9 == rows.count() == spark.read.text(f"{out}/by_report").count()
    assert {p.suffix for p in Path(out, "by_report").rglob("part-*")} == {".gz"}


def test_enriched_text_is_compressed(spark, scratch):
    out = f"{scratch}/enriched-volumes"
    requests, actions = log(spark, [dict(log_id="r", log_ts=0)]), log(spark, [dict(log_id="a", refer_log_id="r")])
    enrichment.write_enriched(actions, requests, out, with_requests=True)
    for name in ("enriched", "requests"):
        assert {p.suffix for p in Path(out, name).glob("part-*")} == {".gz"} and spark.read.text(f"{out}/{name}").count() == 1


def test_copies_for_the_campaign_reports_are_not_shuffled(spark, sf):
    wide = funnel.funnel_wide(*ad_logs(spark, sf))
    by_campaign = {name: dims for name, dims in REPORTS.items() if "campaign_id" in dims}
    steps = funnel.user_funnel(wide, by_campaign)._jdf.queryExecution().executedPlan().toString()
    assert steps.count("Exchange") == 1 and "Exchange" in steps.split("Generate explode", 1)[1]


def test_a_campaign_lies_in_few_partitions_and_a_large_one_is_split(spark):
    # Made-up traffic: 40 campaigns of 50 users each, and one with as many requests as all of them.
    asked = [dict(log_id=f"{c}-{u}", user_id=f"u{u}", log_ts=0, campaign_id=c) for c in range(40) for u in range(50)]
    asked += [dict(log_id=f"large-{u}", user_id=f"u{u}", log_ts=0, campaign_id=99) for u in range(2000)]
    wide = funnel.funnel_wide(log(spark, asked), log(spark, []), log(spark, []))
    by_campaign = {name: dims for name, dims in REPORTS.items() if "campaign_id" in dims}
    per_user = funnel.user_funnel(wide, by_campaign).withColumn("place", F.spark_partition_id()).where("report = 'campaign'")
    places = per_user.groupBy("campaign_id").agg(F.count("*").alias("users"), F.count_distinct("place").alias("n"))
    found = {r["campaign_id"]: (r["users"], r["n"]) for r in places.collect()}
    partitions = spark.sparkContext.defaultParallelism
    assert {c: users for c, (users, _) in found.items()} == {**dict.fromkeys(range(40), 50), 99: 2000}
    assert sum(n for _, n in found.values()) < len(found) + partitions
    assert found[99][1] > 1 or partitions < 4


def test_report_lines_are_compressed(spark, scratch):
    out = f"{scratch}/report-lines"
    write_report_lines(spark.createDataFrame([("media", "1,2"), ("campaign", "3")], "report string, line string"), out)
    assert {p.suffix for p in Path(out).rglob("part-*")} == {".gz"}
    assert sorted(map(tuple, spark.read.text(out).collect())) == [("1,2", "media"), ("3", "campaign")]


def test_equal_app_lists_are_merged_before_they_are_split(spark):
    rows = spark.createDataFrame([("u", ",b,a,b,", 1), ("u", ",b,a,b,", None), ("u", "c", 2), (None, None, 3), ("v", "", 4)],
                                 "user string, apps string, price long")
    sets = audit.merge_value_sets(rows, ["user"], "apps", {"paid": "price"})
    assert "Aggregate" in plan(sets).split("Generate", 1)[1]
    assert sorted(map(tuple, sets.collect()), key=str) == [("u", 3, 3, ["a", "b", "c"]), ("v", 1, 4, []), (None, 1, 3, [])]
