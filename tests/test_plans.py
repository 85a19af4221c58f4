"""Plan shape: scans read only needed columns, filters reach the scan, dedup is cut before the shuffle."""

from funnelkit.plans import audits, daily_reports, identity_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_skips_wide_trailing_columns(spark, sf):
    plan = _plan(daily_reports.funnel_report_rows(spark, sf))
    assert "user_agent" not in plan and "device_apps" not in plan and "search_keywords" not in plan


def test_impression_and_action_scans_read_few_columns(spark, sf):
    plan = daily_reports.funnel_report_rows(spark, sf)._jdf.queryExecution().toString()
    assert "ReadSchema: struct<refer_log_id:string>" in plan
    assert "ReadSchema: struct<refer_log_id:string,pay_price:bigint,action_type:int,log_ts:bigint>" in plan


def test_dedup_is_limited_before_the_shuffle(spark, sf):
    plan = _plan(daily_reports.first_request_per_id(spark, sf))
    assert "WindowGroupLimit" in plan


def test_slice_filter_reaches_the_scan(spark, sf):
    plan = audits.slice_user_requests(spark, sf, user="someone")._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,someone)]" in plan


def test_no_cartesian_products_in_set_comparisons(spark, sf):
    for df in (identity_jobs.audience_overlap(spark, sf), identity_jobs.identity_cardinality(spark, sf),
               audits.reconcile_logs(spark, sf), identity_jobs.daily_payer_match(spark, sf)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_local_time_ignores_session_zone(spark):
    from funnelkit.functions import local_date, local_time
    df = spark.createDataFrame([(1500002421000,), (None,)], "ts long")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = df.select(local_date("ts", "UTC+8").alias("d"), local_time("ts", "UTC+8").alias("t"),
                         local_time("ts", "UTC").alias("u")).collect()
        assert [tuple(r) for r in rows] == [("2017-07-14", "11:20:21", "03:20:21"), (None, None, None)]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
