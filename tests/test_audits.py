import pytest
from pyspark.sql import functions as F

from funnelkit.operators import audit
from funnelkit.operators.dedup import earliest_log_rows, earliest_whole_rows
from funnelkit.plans import audits as a

from helpers import assert_same_rows, duck, rows_of_spark, rows_of_sql

QUERIES = ["repeat_downloaders", "duplicate_requests", "heavy_hitters", "heavy_hitters_by_share", "log_profile", "reconcile_logs",
           "heavy_user_conversions", "combined_activity", "device_app_sets", "slice_user_requests", "top_log_ids"]


def test_low_thresholds_find_heavy_pairs(spark, sf):
    from funnelkit.plans.common import ad_logs
    from funnelkit.operators import audit
    requests, impressions, actions = ad_logs(spark, sf)
    heavy = audit.heavy_hitters(requests, impressions, 50, 30).collect()
    assert heavy and all(r["rows"] >= (50 if r["kind"] == "request" else 30) for r in heavy)
    conv = audit.heavy_user_conversions(requests, actions, 50).collect()
    assert {(r["user_id"], r["user_ip"]) for r in conv} == {
        (r["user_id"], r["user_ip"]) for r in heavy if r["kind"] == "request"}
    active = audit.combined_activity(requests, actions, 20).collect()
    assert all(r["total"] == r["requests"] + r["actions"] >= 20 for r in active)


def test_preview_rows_are_input_rows(spark, sf):
    out = a.preview_requests(spark, sf).collect()
    assert len(out) == 20
    src = rows_of_sql(duck(sf), "SELECT log_id, user_id, campaign_id FROM ad_requests")
    got = rows_of_spark(spark.createDataFrame(out))
    assert all(src[k] >= v for k, v in got.items())


def test_slice_without_any_user_is_empty(spark, sf, scratch):
    import os
    from pyspark.sql import functions as F
    tables = os.path.join(scratch, "no-users")
    # Made-up variant of the request log with every user removed.
    (spark.read.parquet(f"{sf}/ad_requests.parquet").withColumn("user_id", F.lit(None).cast("string"))
     .write.mode("overwrite").parquet(os.path.join(tables, "ad_requests.parquet")))
    assert a.slice_user_requests(spark, tables).count() == 0


def test_repeat_downloader_options(spark, sf):
    everyone = a.repeat_downloaders(spark, sf).collect()
    same_app = a.repeat_downloaders(spark, sf, same_app=True).collect()
    assert {r["user_id"] for r in same_app} == {r["user_id"] for r in everyone if r["distinct_apps"] < r["downloads"]}
    first = next(r for r in everyone if r["user_id"] is not None)
    only = a.repeat_downloaders(spark, sf, user=first["user_id"]).collect()
    assert [tuple(r) for r in only] == [tuple(first)]


def test_share_based_heavy_hitters_find_the_busiest_device(spark, sf):
    rows = a.heavy_hitters_by_share(spark, sf).collect()
    assert any(r["kind"] == "request" for r in rows)


def test_preview_forms(spark, sf):
    from funnelkit.operators import audit
    requests = spark.read.parquet(f"{sf}/ad_requests.parquet")
    ordered = audit.preview(requests, ["log_id", "app_id"], 5, order=["log_id"]).collect()
    assert [r["log_id"] for r in ordered] == sorted(r["log_id"] for r in ordered)
    via_sql = audit.preview_sql(requests, "requests_preview", ["log_id", "user_id", "campaign_id"], 7)
    assert via_sql.columns == ["log_id", "user_id", "campaign_id"] and via_sql.count() == 7


@pytest.mark.parametrize("thresholds", [(1, 1), (3, 2), (40, 20)])
def test_heavy_pairs_are_those_of_the_whole_deduplicated_log(spark, odd, thresholds):
    requests, impressions = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("ad_requests", "ad_impressions"))
    whole = audit._heavy(audit._pair_counts(requests, impressions), *thresholds)
    assert_same_rows(rows_of_spark(audit.heavy_hitters(requests, impressions, *thresholds)), rows_of_spark(whole))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_whole_rows_with_a_common_id(spark, odd, broadcast_rows):
    rows = spark.read.parquet(f"{odd}/ad_requests.parquet")
    rows = rows.withColumn("log_id", F.when(F.xxhash64("log_id") % 3 == 0, "common").otherwise(F.col("log_id")))
    assert_same_rows(rows_of_spark(earliest_whole_rows(rows, "log_id", broadcast_rows)), rows_of_spark(earliest_log_rows(rows, ["log_id"])))
