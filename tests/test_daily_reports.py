from funnelkit.oracle import reference_sql
from funnelkit.plans import daily_reports as d
from funnelkit.schemas import FUNNEL_METRICS, REPORTS

from helpers import assert_same_rows, duck, rows_of_spark, rows_of_sql


def test_daily_reports_match_reference_sql(spark, sf):
    out = d.daily_funnel_reports(spark, sf)
    assert_same_rows(rows_of_spark(out), rows_of_sql(duck(sf), reference_sql("daily_funnel_reports")))


def test_single_report_matches_its_rows_of_all_reports(spark, sf):
    sql = reference_sql("daily_funnel_reports")
    cols = ", ".join([*REPORTS["media_zone"], *FUNNEL_METRICS])
    expected = rows_of_sql(duck(sf), f"SELECT {cols} FROM ({sql}) WHERE report = 'media_zone'")
    assert_same_rows(rows_of_spark(d.report_media_zone(spark, sf)), expected)


def test_reports_on_odd_rows(spark, odd):
    out = d.funnel_report_rows(spark, odd)
    assert_same_rows(rows_of_spark(out), rows_of_sql(duck(odd), reference_sql("daily_funnel_reports")))


def test_approx_users_within_tolerance(spark, sf):
    from funnelkit.schemas import USER_METRIC_OF
    keys = REPORTS["campaign"]
    exact = {tuple(r[k] for k in keys): r for r in d.report_campaign(spark, sf).collect()}
    approx = d.approx_campaign_users(spark, sf).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[tuple(r[k] for k in keys)]
        for count_col, users_col in USER_METRIC_OF.items():
            assert e[count_col] == r[count_col]
            est, true = r[users_col], e[users_col]
            assert 0 <= est <= r[count_col]
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_report_files_carry_only_own_dimensions(spark, sf):
    lines = d.write_report_files(spark, sf)
    per_report = {r["report"]: r["line"] for r in lines.dropDuplicates(["report"]).collect()}
    assert set(per_report) == set(REPORTS)
    for name, line in per_report.items():
        assert len(line.split(",")) == len(REPORTS[name]) + len(FUNNEL_METRICS)
    assert lines.count() == d.funnel_report_rows(spark, sf).count()


def test_report_laws(spark, sf):
    from pyspark.sql import functions as F
    rows = d.funnel_report_rows(spark, sf).cache()
    for users, count in [("request_users", "requests"), ("match_users", "matches"), ("install_users", "installs")]:
        assert rows.where(F.col(users) > F.col(count)).count() == 0
    per_date = {r["report_date"]: r["requests"] for r in rows.where("report = 'independent'").collect()}
    for name in REPORTS:
        sums = rows.where(F.col("report") == name).groupBy("report_date").agg(F.sum("requests").alias("n")).collect()
        assert {r["report_date"]: r["n"] for r in sums} == per_date


def test_reports_ignore_duplicated_input(spark, sf, scratch):
    from funnelkit.operators import funnel
    from funnelkit.plans.common import ad_logs
    requests, impressions, actions = ad_logs(spark, sf)
    base = rows_of_spark(funnel.funnel_reports(funnel.funnel_wide(requests, impressions, actions)))
    doubled = funnel.funnel_reports(funnel.funnel_wide(requests.unionByName(requests).repartition(3),
                                                       impressions.unionByName(impressions), actions.unionByName(actions)))
    assert_same_rows(rows_of_spark(doubled), base)


def test_report_plan_has_one_expand_and_no_python(spark, sf):
    plan = d.funnel_report_rows(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert sum(1 for line in plan.splitlines() if "- Expand [" in line or line.startswith("Expand [")) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_reports_with_one_device_holding_a_third_of_requests(spark, sf, scratch):
    import os
    from pyspark.sql import functions as F
    from funnelkit.operators import funnel
    from funnelkit.session import read_table
    requests = read_table(spark, sf, "ad_requests")
    hot = requests.where(F.col("user_id").isNotNull()).groupBy("user_id").count().orderBy(F.desc("count")).first()
    # Made-up traffic: the busiest device's requests copied under new log ids until it sends over a third.
    n = requests.count() // max(hot["count"], 1) // 2 + 1
    copies = (requests.where(F.col("user_id") == hot["user_id"])
              .withColumn("_i", F.explode(F.sequence(F.lit(1), F.lit(n))))
              .withColumn("log_id", F.concat("log_id", F.lit("-"), F.col("_i").cast("string"))).drop("_i"))
    tables = os.path.join(scratch, "skewed")
    requests.unionByName(copies).write.mode("overwrite").parquet(os.path.join(tables, "ad_requests.parquet"))
    for name in ("ad_impressions", "ad_actions"):
        read_table(spark, sf, name).write.mode("overwrite").parquet(os.path.join(tables, f"{name}.parquet"))
    skewed = read_table(spark, tables, "ad_requests")
    share = skewed.where(F.col("user_id") == hot["user_id"]).count() / skewed.count()
    assert share > 1 / 3
    out = funnel.funnel_reports(funnel.funnel_wide(skewed, read_table(spark, tables, "ad_impressions"),
                                                   read_table(spark, tables, "ad_actions")))
    assert_same_rows(rows_of_spark(out), rows_of_sql(duck(tables), reference_sql("daily_funnel_reports")))


def test_approx_users_within_tolerance_on_odd_rows(spark, odd):
    test_approx_users_within_tolerance(spark, odd)


def test_each_report_folder_holds_the_rows_of_its_report(spark, sf, scratch):
    out = f"{scratch}/report-folders"
    d.run_daily_reports(spark, sf, out)
    con = duck(sf)
    con.execute(f"CREATE TABLE reports AS {reference_sql('daily_funnel_reports')}")
    for name, dims in REPORTS.items():
        expected = rows_of_sql(con, f"SELECT {', '.join([*dims, *FUNNEL_METRICS])} FROM reports WHERE report = '{name}'")
        assert expected
        assert_same_rows(rows_of_spark(spark.read.parquet(f"{out}/{name}")), expected)
