"""Campaign steering reports against their SQL, and the laws that their figures keep."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelkit.operators.campaigns import app_payments
from funnelkit.plans import campaign_jobs
from funnelkit.plans.daily_reports import attach_impressions

from helpers import assert_same_rows, rows_of_spark


def test_reach_never_grows_and_exposures_add_up(spark, odd):
    out = campaign_jobs.campaign_frequency(spark, odd).cache()
    before = F.lag("reach").over(Window.partitionBy("campaign_id").orderBy("exposures"))
    assert out.withColumn("before", before).where("reach > before OR reach < users").count() == 0
    exposed = attach_impressions(spark, odd).where("user_id <> '' AND has_impression = 1").count()
    assert out.select(F.sum(F.col("users") * F.col("exposures"))).first()[0] == exposed


def test_shares_end_at_one_and_repeated_rows_change_nothing(spark, odd, scratch):
    out = campaign_jobs.late_conversions(spark, odd)
    last = out.groupBy("report_date", "campaign_id", "action_type").agg(F.max_by("share_so_far", "lag_days").alias("share"))
    assert {r["share"] for r in last.collect()} == {1.0}
    for name in ("ad_requests", "ad_actions"):
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        rows.union(rows).repartition(5).write.parquet(f"{scratch}/twice/{name}.parquet")
    assert_same_rows(rows_of_spark(campaign_jobs.late_conversions(spark, f"{scratch}/twice")), rows_of_spark(out))


def test_amounts_are_read_as_digits(spark):
    # Made-up payment lines of one app; only the first four are well-formed successful payments.
    amounts = ["6.00", "0.0001", "999999999999.9999", "7", "7.", ".5", "1e3", "-1", "7.12345", "7\n", ""]
    lines = [("20260302", f"o{i}\tapp\tc\tp\te\t{a}\tt\tSUCCESS") for i, a in enumerate(amounts)]
    lines += [lines[0], ("20260302", "o\tapp\tc\tp\te\t5\tt\tFAILED"), ("20260302", "o\t\tc\tp\te\t5\tt\tSUCCESS"), ("20260302", "short")]
    rows = app_payments(spark.createDataFrame(lines, "pay_day string, line string")).collect()
    assert [tuple(r) for r in rows] == [("20260302", "app", 4, 60000 + 1 + 9999999999999999 + 70000)]
