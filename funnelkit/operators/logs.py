"""Per-log operators: validation, time backfill, request facts, action decoding and log enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import local_date, local_hour, local_time, nonblank
from funnelkit.operators.dedup import earliest_log_rows, earliest_whole_rows
from funnelkit.schemas import (
    ACTION_CLICK,
    ACTION_DOWNLOAD,
    ACTION_HOME,
    ACTION_INSTALL,
    DEFAULT_TZ,
    LOG_COLUMNS,
    REQUEST_CONTEXT_COLUMNS,
)


def request_rule() -> Column:
    """The log validator: log type 1-3, a non-empty log id, and non-null, non-negative ad position and app ids."""
    return (
        F.col("log_type").isin(1, 2, 3)
        & nonblank("log_id")
        & F.col("ad_pos_id").isNotNull() & (F.col("ad_pos_id") >= 0)
        & F.col("app_id").isNotNull() & (F.col("app_id") >= 0)
    )


def rejection_reason(referral: bool = False) -> Column:
    """The first validator rule a log row fails, or null when it passes: ``log_type``, ``log_id``, ``ad_pos_id``,
    ``app_id``, then (for impressions and actions, with ``referral``) ``refer_log_id``."""
    reason = (F.when(~F.coalesce(F.col("log_type").isin(1, 2, 3), F.lit(False)), F.lit("log_type"))
              .when(~F.coalesce(nonblank("log_id"), F.lit(False)), F.lit("log_id"))
              .when(~F.coalesce(F.col("ad_pos_id") >= 0, F.lit(False)), F.lit("ad_pos_id"))
              .when(~F.coalesce(F.col("app_id") >= 0, F.lit(False)), F.lit("app_id")))
    if referral:
        reason = reason.when(~F.coalesce(nonblank("refer_log_id"), F.lit(False)), F.lit("refer_log_id"))
    return reason


def rejected_log_rows(requests: DataFrame, impressions: DataFrame, actions: DataFrame) -> DataFrame:
    """Log rows that the validators drop, each with its log kind and the first rule it fails.

    Requests are judged by the log validator, impressions and actions also need a referral (the strict rule of the
    JSON feed). Together with the passing rows they make up the input exactly.
    """
    parts = [(requests, "request", False), (impressions, "impression", True), (actions, "action", True)]
    out = None
    for df, kind, referral in parts:
        rows = df.select(F.lit(kind).alias("kind"), rejection_reason(referral).alias("reason"), *LOG_COLUMNS)
        rows = rows.where(F.col("reason").isNotNull())
        out = rows if out is None else out.unionByName(rows)
    return out


def valid_requests(df: DataFrame) -> DataFrame:
    """Rows that pass the log validator, repeats kept. The user is not checked."""
    return df.where(F.coalesce(request_rule(), F.lit(False)))


def valid_referrals(df: DataFrame, strict: bool = False) -> DataFrame:
    """Impression or action rows that name the request they refer to; ``strict`` adds the request validator."""
    rule = nonblank("refer_log_id")
    if strict:
        rule = rule & request_rule()
    return df.where(F.coalesce(rule, F.lit(False)))


def backfill_log_time(df: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Reset ``log_date`` and ``log_time`` from ``log_ts`` in ``tz`` on every row (null where ``log_ts`` is null)."""
    return df.withColumns({"log_date": local_date("log_ts", tz), "log_time": local_time("log_ts", tz)})


# Request columns that the funnel reads.
FACT_COLUMNS = [
    "log_ts", "batch_id", "ad_source_id", "campaign_id", "strategy_id", "creative_id", "media_id", "ad_pos_id",
    "strategy_price", "deal_price", "is_matched", "country", "province", "city", "user_id",
]


def first_requests(requests: DataFrame, needed: Sequence[str] | None = None) -> DataFrame:
    """One request per non-null ``log_id``: the earliest by ``log_ts``, ties broken by the other columns."""
    return earliest_whole_rows(requests.where(F.col("log_id").isNotNull()), "log_id", needed=needed)


def request_facts(requests: DataFrame, tz: str = DEFAULT_TZ, extra: Sequence[str] = ()) -> DataFrame:
    """Each deduplicated request as report dimensions, user, matched flag and the two prices.

    ``user`` is ``user_id`` with null read as the user ``'null'``; ``extra`` keeps further request columns.
    """
    first = first_requests(requests, needed=list(dict.fromkeys([*FACT_COLUMNS, *extra])))
    return first.select(
        "log_id",
        local_date("log_ts", tz).alias("report_date"),
        "campaign_id", "strategy_id", "creative_id", "ad_source_id", "media_id", "ad_pos_id",
        "country", "province", "city",
        local_hour("log_ts", tz).alias("hour"),
        F.coalesce(F.col("user_id"), F.lit("null")).alias("user"),
        F.when(F.col("is_matched") == 1, 1).otherwise(0).alias("matched"),
        "strategy_price", "deal_price",
        *[c for c in extra if c not in ("log_id",)],
    )


def _flag(code: int) -> Column:
    return F.when(F.col("action_type") == code, 1).otherwise(0)


def decode_actions(actions: DataFrame) -> DataFrame:
    """One row per action: four 0/1 stage flags from ``action_type``, and the pay price, which only downloads carry."""
    return actions.select(
        "log_id", "refer_log_id", "action_type",
        _flag(ACTION_CLICK).alias("click"),
        _flag(ACTION_HOME).alias("home"),
        _flag(ACTION_DOWNLOAD).alias("download"),
        _flag(ACTION_INSTALL).alias("install"),
        F.when(F.col("action_type") == ACTION_DOWNLOAD, F.coalesce(F.col("pay_price"), F.lit(0)))
        .otherwise(F.lit(0)).cast("bigint").alias("pay"),
    )


def collapse_actions(actions: DataFrame) -> DataFrame:
    """One row per non-null ``refer_log_id``: presence flags per stage and the latest download's pay price.

    The price is that of the download with the largest ``log_ts`` (null oldest; ties to the larger price), not a
    sum. Groups of unknown types give zeros. All aggregates combine partially before the shuffle, so a referral
    key shared by many rows is reduced map-side.
    """
    latest_download = F.max(
        F.when(
            F.col("action_type") == ACTION_DOWNLOAD,
            F.struct(
                F.col("log_ts").isNotNull().alias("has_ts"),
                F.col("log_ts").alias("ts"),
                F.coalesce(F.col("pay_price"), F.lit(0)).alias("price"),
            ),
        )
    )
    return (
        actions.where(F.col("refer_log_id").isNotNull())
        .groupBy("refer_log_id")
        .agg(
            F.max(_flag(ACTION_CLICK)).alias("click"),
            F.max(_flag(ACTION_HOME)).alias("home"),
            F.max(_flag(ACTION_DOWNLOAD)).alias("download"),
            F.max(_flag(ACTION_INSTALL)).alias("install"),
            latest_download.alias("_latest"),
        )
        .select(
            "refer_log_id", "click", "home", "download", "install",
            F.coalesce(F.col("_latest.price"), F.lit(0)).cast("bigint").alias("pay_amount"),
        )
    )


def dedupe_actions(actions: DataFrame, needed: Sequence[str] | None = None) -> DataFrame:
    """One action per (``refer_log_id``, ``action_type``), nulls being values: the earliest by ``log_ts``."""
    return earliest_log_rows(actions, ["refer_log_id", "action_type"], needed=needed)


def first_referrals(events: DataFrame, needed: Sequence[str] | None = None) -> DataFrame:
    """One impression or action per non-null ``refer_log_id``: the earliest by ``log_ts``."""
    return earliest_log_rows(events, ["refer_log_id"], needed=needed, nonnull=["refer_log_id"])


def enrich_events(events: DataFrame, requests: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Attach each impression or action to its request.

    Events are cut to one per ``refer_log_id`` (the earliest), requests to one per ``log_id`` with ``log_date`` and
    ``log_time`` reset from ``log_ts``; the inner join copies the sixteen request context fields onto the event and
    keeps the other 31 of the event's own. Both sides are unique on the join key, so the join has no hot keys.
    """
    kept = first_referrals(events)
    context = backfill_log_time(first_requests(requests, needed=["log_ts", *REQUEST_CONTEXT_COLUMNS]), tz)
    ctx = context.select(F.col("log_id").alias("_req_id"), *[F.col(c).alias(f"_req_{c}") for c in REQUEST_CONTEXT_COLUMNS])
    joined = kept.join(ctx, kept["refer_log_id"] == ctx["_req_id"], "inner")
    return joined.select(
        *[F.col(f"_req_{c}").alias(c) if c in REQUEST_CONTEXT_COLUMNS else F.col(c) for c in LOG_COLUMNS]
    )


def slice_logs(df: DataFrame, **equals: object) -> DataFrame:
    """Drill down to rows whose columns equal the given values exactly; pushed down to the scan."""
    for name, value in equals.items():
        if value is not None:
            df = df.where(F.col(name) == F.lit(value))
    return df
