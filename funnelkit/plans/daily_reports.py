"""Daily ad-funnel reports from the Parquet logs: the nine reports, their per-user intermediate, detail rows,
the 18-metric form and approximate users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import funnel, logs
from funnelkit.operators.dedup import earliest_whole_rows
from funnelkit.plans.common import ad_logs
from funnelkit.schemas import ADDITIVE_MEASURES, DEFAULT_TZ, FUNNEL_METRICS, REPORTS
from funnelkit.session import fresh_dir, read_table
from funnelkit.sources.reports import report_lines, write_report_lines, write_reports
from funnelkit.sources.text import write_by_key


def run_daily_reports(spark: SparkSession, tables_dir: str, output_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The daily job: dedupe the three logs, build the wide table and write the nine reports, one folder each."""
    requests, impressions, actions = ad_logs(spark, tables_dir)
    reports = funnel.funnel_reports(funnel.funnel_wide(requests, impressions, actions, tz))
    return write_reports(reports, output_dir, REPORTS, FUNNEL_METRICS)


def daily_funnel_reports(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """All nine reports with the 17 metrics, written per report to a fresh folder and read back."""
    return run_daily_reports(spark, tables_dir, fresh_dir(spark, "daily-reports"), tz)


def funnel_report_rows(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The nine reports as one lazy DataFrame (no output written)."""
    requests, impressions, actions = ad_logs(spark, tables_dir)
    return funnel.funnel_reports(funnel.funnel_wide(requests, impressions, actions, tz), store=False)


def _single(name: str):
    def query(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
        requests, impressions, actions = ad_logs(spark, tables_dir)
        return funnel.single_report(funnel.funnel_wide(requests, impressions, actions, tz), name)
    query.__name__ = f"report_{name}"
    query.__doc__ = f"The {name.replace('_', ' ')} report: its dimensions and the 17 funnel metrics."
    return query


report_campaign = _single("campaign")
report_campaign_segment = _single("campaign_segment")
report_campaign_zone = _single("campaign_zone")
report_media = _single("media")
report_media_segment = _single("media_segment")
report_media_zone = _single("media_zone")
report_independent = _single("independent")
report_independent_segment = _single("independent_segment")
report_independent_zone = _single("independent_zone")


def run_user_funnel_reports(spark: SparkSession, tables_dir: str, output_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The cached daily job: persist the per-user aggregate once, then write each report's own columns."""
    requests, impressions, actions = ad_logs(spark, tables_dir)
    per_user = funnel.user_funnel(funnel.funnel_wide(requests, impressions, actions, tz))
    per_report = {name: [*dims, "user"] for name, dims in REPORTS.items()}
    return write_reports(per_user, output_dir, per_report, ADDITIVE_MEASURES)


def user_funnel_reports(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per-user funnel sums at each report grain, written per report and read back."""
    return run_user_funnel_reports(spark, tables_dir, fresh_dir(spark, "user-funnel"), tz)


def funnel_report_extended(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The 18-metric reports: request batches and per-stage users from each stage's own rows."""
    requests, impressions, actions = ad_logs(spark, tables_dir)
    return funnel.funnel_report_extended(requests, impressions, actions, tz)


def approx_campaign_users(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ, lg_k: int = 14) -> DataFrame:
    """Campaign report with HyperLogLog user estimates and exact counts and amounts."""
    requests, impressions, actions = ad_logs(spark, tables_dir)
    wide = funnel.funnel_wide(requests, impressions, actions, tz)
    out = funnel.approx_reports(wide, {"campaign": REPORTS["campaign"]}, lg_k)
    return out.select(*REPORTS["campaign"], *FUNNEL_METRICS)


def run_detail_rows(spark: SparkSession, tables_dir: str, output_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Detail rows filed by report name as gzip text, lines being key, tab, value (value: the row's fields comma-joined).

    Only the request-action rows are stored; their copies for the reports are made as they are written or read."""
    requests, impressions, actions = ad_logs(spark, tables_dir)
    staged_path = f"{output_dir.rstrip('/')}/_rows"
    funnel.request_action_rows(requests, impressions, actions, tz).write.parquet(staged_path)
    staged = funnel.funnel_detail_rows(spark.read.parquet(staged_path))
    value_cols = [c for c in staged.columns if c != "report"]
    keyed = staged.select("report", F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null"))
                                                       for c in value_cols]).alias("value"))
    write_by_key(keyed, "report", "value", f"{output_dir.rstrip('/')}/by_report", keys=list(REPORTS), compression="gzip")
    return staged


def funnel_detail_rows(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Unaggregated detail rows, nine per request-action row, written by report and read back."""
    return run_detail_rows(spark, tables_dir, fresh_dir(spark, "detail-rows"), tz)


def write_report_files(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Route the report rows to a folder per report as comma-joined text, and return the written lines."""
    out = fresh_dir(spark, "report-files")
    reports = funnel.funnel_reports(funnel.funnel_wide(*ad_logs(spark, tables_dir), tz))
    lines = report_lines(reports, REPORTS, FUNNEL_METRICS)
    write_report_lines(lines, out)
    return spark.read.text(out).select("report", F.col("value").alias("line"))


def request_facts(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each deduplicated request as report dimensions, user, matched flag and prices."""
    requests = read_table(spark, tables_dir, "ad_requests")
    return logs.request_facts(requests, tz)


def funnel_wide(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per distinct request with its impression and collapsed action flags."""
    requests, impressions, actions = ad_logs(spark, tables_dir)
    return funnel.funnel_wide(requests, impressions, actions, tz).select(*funnel.WIDE_COLUMNS)


def attach_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request with a flag for any impression referring to it."""
    requests, impressions = (read_table(spark, tables_dir, "ad_requests"),
                             read_table(spark, tables_dir, "ad_impressions"))
    return funnel.attach_impressions(requests, impressions)


def collapse_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per referred request: stage flags and the latest download's price."""
    actions = read_table(spark, tables_dir, "ad_actions")
    return logs.collapse_actions(actions)


def decode_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every action row decoded into stage flags and the pay price that counts."""
    actions = read_table(spark, tables_dir, "ad_actions")
    return logs.decode_actions(actions)


def dedupe_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole action row per referred request and action type."""
    actions = read_table(spark, tables_dir, "ad_actions")
    return logs.dedupe_actions(actions)


def first_request_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole request row per log id, the earliest, deterministically."""
    requests = read_table(spark, tables_dir, "ad_requests")
    return earliest_whole_rows(requests, "log_id")


def funnel_by_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row per request and distinct action type, each log keeping its own user."""
    requests, impressions, actions = ad_logs(spark, tables_dir)
    return funnel.funnel_by_action(requests, impressions, actions)


def funnel_engaged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with an impression and an action, one row per action type."""
    requests, impressions, actions = ad_logs(spark, tables_dir)
    return funnel.funnel_engaged(requests, impressions, actions)


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rows that pass the log validator."""
    requests = read_table(spark, tables_dir, "ad_requests")
    return logs.valid_requests(requests)


def valid_referrals(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Impression and action rows that name their request (``strict`` adds the log validator)."""
    impressions, actions = (read_table(spark, tables_dir, "ad_impressions"),
                            read_table(spark, tables_dir, "ad_actions"))
    return (logs.valid_referrals(impressions, strict).select(F.lit("impression").alias("kind"), "*")
            .unionByName(logs.valid_referrals(actions, strict).select(F.lit("action").alias("kind"), "*")))


def rejected_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows failing validation, with their kind and the first failed rule, written to a quarantine folder."""
    rows = logs.rejected_log_rows(*ad_logs(spark, tables_dir))
    out = fresh_dir(spark, "log-quarantine")
    rows.write.parquet(out)
    return spark.read.parquet(out)


def backfill_request_times(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every request row with log_date and log_time reset from log_ts in ``tz``."""
    requests = read_table(spark, tables_dir, "ad_requests")
    return logs.backfill_log_time(requests, tz)


