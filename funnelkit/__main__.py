"""Command line for the batch and streaming jobs: ``spark-submit funnelkit/__main__.py <job> [options]`` or
``python -m funnelkit <job> [options]``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from funnelkit.session import apply_recommended_conf


def _daily(spark, args):
    from funnelkit.plans.daily_reports import run_daily_reports
    run_daily_reports(spark, args.tables, args.output, args.tz)


def _user_funnel(spark, args):
    from funnelkit.plans.daily_reports import run_user_funnel_reports
    run_user_funnel_reports(spark, args.tables, args.output, args.tz)


def _detail(spark, args):
    from funnelkit.plans.daily_reports import run_detail_rows
    run_detail_rows(spark, args.tables, args.output, args.tz)


def _json_reports(spark, args):
    from funnelkit.plans.io_jobs import run_json_daily_report
    from funnelkit.sources.text import read_lines
    lines = read_lines(spark, args.input, with_path=True, recursive=True).withColumnRenamed("value", "line")
    root = args.input.rstrip("/") + "/"
    from pyspark.sql import functions as F
    # Paths relative to the feed root start with the log kind (match, impre, action).
    lines = lines.withColumn("path", F.substring_index(F.col("path"), root.split("://")[-1], -1))
    run_json_daily_report(lines, args.output, args.tz)


def _crm_join(spark, args):
    from funnelkit.plans.identity_jobs import run_crm_tag_join_files
    run_crm_tag_join_files(spark, args.crm, args.tags, args.output, args.files)


def _enrich(spark, args):
    from funnelkit.plans.enrichment import run_action_enrichment
    run_action_enrichment(spark, args.input, args.output, args.day, args.tz)


def _running_counts(spark, args):
    from funnelkit.streaming import jobs
    from funnelkit.streaming.sources import kafka_stream, replay_stream, topic
    stream = (kafka_stream(spark, args.brokers, ["report"]) if args.brokers
              else topic(replay_stream(spark, args.input), "report"))
    query = jobs.run_running_counts(stream, args.output, args.checkpoint, jobs.RUNNING_COUNTS_TRIGGER)
    jobs.run_until_done(query, args.timeout)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="funnelkit")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, fn, help_text in (("daily-reports", _daily, "nine funnel reports from the Parquet logs"),
                                ("user-funnel", _user_funnel, "per-user funnel sums per report"),
                                ("detail-rows", _detail, "unaggregated detail rows filed by report")):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--tables", required=True, help="folder with ad_requests, ad_impressions, ad_actions")
        p.add_argument("--output", required=True)
        p.add_argument("--tz", default="UTC+8")
        p.set_defaults(run=fn)
    p = sub.add_parser("json-reports", help="18-metric reports of engaged requests from a JSON-lines feed")
    p.add_argument("--input", required=True, help="feed root holding match/, impre/ and action/")
    p.add_argument("--output", required=True)
    p.add_argument("--tz", default="UTC+8")
    p.set_defaults(run=_json_reports)
    p = sub.add_parser("crm-join", help="271-field CRM-tag records from raw exports")
    p.add_argument("--crm", required=True)
    p.add_argument("--tags", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--files", type=int, default=4)
    p.set_defaults(run=_crm_join)
    p = sub.add_parser("enrich-actions", help="one day of Avro actions enriched with their requests")
    p.add_argument("--input", required=True, help="Avro root holding match/ and action/")
    p.add_argument("--output", required=True)
    p.add_argument("--day", required=True, help="yyyyMMdd, or a glob")
    p.add_argument("--tz", default="UTC+8")
    p.set_defaults(run=_enrich)
    p = sub.add_parser("running-counts", help="streaming counts per record class")
    p.add_argument("--brokers", help="Kafka bootstrap servers; without them --input is replayed")
    p.add_argument("--input", help="exported message log to replay")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--timeout", type=float, default=600.0, help="seconds before the job stops")
    p.set_defaults(run=_running_counts)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"funnelkit-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    args.run(spark, args)


if __name__ == "__main__":
    main()
