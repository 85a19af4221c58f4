"""The ad funnel: link requests to impressions and actions, and report 17 (or 18) metrics at nine grains.

Unique users are exact and computed in two aggregations: first the additive measures are summed per report,
dimension values and user, then a second aggregation sums the measures and counts the users whose measure is above
zero. For the first, rows are stored and brought together once by campaign and user, and copied for the six reports by
campaign only then, so the copies are not shuffled. A campaign's users lie side by side, so the second mostly finds a group
whole in one task and shuffles little more than the reports' own rows. The three reports of whole traffic use grouping sets,
whose partial sums are small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.logs import collapse_actions, dedupe_actions, first_referrals, first_requests, request_facts
from funnelkit.schemas import (
    ACTION_CLICK,
    ACTION_DOWNLOAD,
    ACTION_HOME,
    ACTION_INSTALL,
    ADDITIVE_MEASURES,
    ALL_DIMS,
    CAMPAIGN_DIMS,
    DEFAULT_TZ,
    DIM_TYPES,
    EXTENDED_METRICS,
    FUNNEL_METRICS,
    LOG_COLUMNS,
    REPORTS,
    USER_METRIC_OF,
)
from funnelkit.session import fresh_dir


def attach_impressions(requests: DataFrame, impressions: DataFrame) -> DataFrame:
    """Each distinct request (``log_id``, ``user_id``) with ``has_impression`` = 1 if any impression refers to it."""
    first = first_requests(requests, needed=["user_id"])
    return _flag_impressions(first, impressions).select("log_id", "user_id", "has_impression")


def _impressed_ids(impressions: DataFrame) -> DataFrame:
    # distinct() aggregates partially, so repeated impressions of one request never cross the network twice.
    return (
        impressions.where(F.col("refer_log_id").isNotNull())
        .select(F.col("refer_log_id").alias("log_id")).distinct()
        .withColumn("has_impression", F.lit(1))
    )


def _flag_impressions(requests: DataFrame, impressions: DataFrame) -> DataFrame:
    return (
        requests.join(_impressed_ids(impressions), "log_id", "left")
        .withColumn("has_impression", F.coalesce(F.col("has_impression"), F.lit(0)))
    )


def funnel_wide(requests: DataFrame, impressions: DataFrame, actions: DataFrame, tz: str = DEFAULT_TZ,
                extra: Sequence[str] = ()) -> DataFrame:
    """One row per distinct request: dimensions, user, prices, impression flag and collapsed action flags.

    Impressions and actions that refer to no request drop out; a request without actions gets zeros. Both joins
    are on ``log_id`` with at most one row per key on each side; the sides are left to the planner (a broadcast
    only when the runtime size is under the session's threshold, otherwise a co-partitioned sort-merge join).
    ``has_action`` marks requests with at least one action of any type.
    """
    facts = request_facts(requests, tz, extra=extra)
    collapsed = collapse_actions(actions).withColumnRenamed("refer_log_id", "log_id").withColumn("has_action", F.lit(1))
    wide = _flag_impressions(facts, impressions).join(collapsed, "log_id", "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("click", "home", "download", "install", "has_action")}
    zero["pay_amount"] = F.coalesce(F.col("pay_amount"), F.lit(0)).cast("bigint")
    return wide.withColumns(zero).withColumnRenamed("has_impression", "impression")


WIDE_COLUMNS = [
    "log_id", "report_date", "hour", "campaign_id", "strategy_id", "creative_id", "ad_source_id", "media_id",
    "ad_pos_id", "country", "province", "city", "user", "matched", "strategy_price", "deal_price", "impression",
    "click", "home", "download", "pay_amount", "install",
]


def _measures() -> dict[str, Column]:
    """The ten additive measures of one wide row."""
    return {
        "requests": F.lit(1).cast("bigint"),
        "matches": F.col("matched").cast("bigint"),
        "bid_amount": F.coalesce(F.col("strategy_price"), F.lit(0)).cast("bigint"),
        "deal_amount": F.coalesce(F.col("deal_price"), F.lit(0)).cast("bigint"),
        "impressions": F.col("impression").cast("bigint"),
        "clicks": F.col("click").cast("bigint"),
        "home_visits": F.col("home").cast("bigint"),
        "downloads": F.col("download").cast("bigint"),
        "pay_amount": F.col("pay_amount").cast("bigint"),
        "installs": F.col("install").cast("bigint"),
    }


def _grouping_ids(group_cols: Sequence[str], sets: Mapping[str, Sequence[str]]) -> dict[int, str]:
    """``grouping_id()`` of each named grouping set: bit (n-1-i) is set when column i is not in the set."""
    n = len(group_cols)
    return {sum(1 << (n - 1 - i) for i, c in enumerate(group_cols) if c not in set(members)): name
            for name, members in sets.items()}


def _report_name(gid: Column, ids: Mapping[int, str]) -> Column:
    expr = None
    for value, name in ids.items():
        expr = F.when(gid == value, F.lit(name)) if expr is None else expr.when(gid == value, F.lit(name))
    return expr


def _expand_reports(rows: DataFrame, reports: Mapping[str, Sequence[str]], keys: Sequence[str],
                    aggs: Sequence[Column], store: bool = False) -> DataFrame:
    """Aggregate ``rows`` per report, its dimensions and ``keys``; one grouping set per report.

    Returns ``report``, the 11 dimension columns (null where unused), the keys and the aggregates. With ``store``, the rows are
    stored first, and their copies for the reports by campaign are not shuffled; the other reports read them separately.
    """
    by_campaign = {name: dims for name, dims in reports.items() if set(CAMPAIGN_DIMS) <= set(dims)}
    if store and len(by_campaign) > 1:
        path = fresh_dir(rows.sparkSession, "report-rows")
        rows.write.parquet(path)
        stored = rows.sparkSession.read.parquet(path)
        out = _copies_by_campaign(stored, by_campaign, keys).groupBy("report", *ALL_DIMS, *keys).agg(*aggs)
        others = {name: dims for name, dims in reports.items() if name not in by_campaign}
        return out.unionByName(_expand_reports(stored, others, keys, aggs)) if others else out
    if len(reports) == 1:
        (name, dims), = reports.items()
        out = rows.groupBy(*dims, *keys).agg(*aggs).withColumn("report", F.lit(name))
        for d in ALL_DIMS:
            if d not in dims:
                out = out.withColumn(d, F.lit(None).cast(DIM_TYPES[d]))
        return out
    group_cols = [*keys, *ALL_DIMS]
    sets = [[*keys, *dims] for dims in reports.values()]
    ids = _grouping_ids(group_cols, {name: [*keys, *dims] for name, dims in reports.items()})
    out = rows.groupingSets(sets, *group_cols).agg(*aggs, F.grouping_id().alias("_gid"))
    return out.withColumn("report", _report_name(F.col("_gid"), ids)).drop("_gid")


def _copies_by_campaign(rows: DataFrame, reports: Mapping[str, Sequence[str]], keys: Sequence[str],
                        task_rows: int = 100_000) -> DataFrame:
    """``rows`` once per report with that report's dimensions (others null), lying together by campaign dimensions and ``keys``:
    a grouping by report, dimensions and ``keys`` needs no further shuffle.

    They are placed by ranges, so a campaign lies in one partition or in neighbouring ones, and a large one is split between its keys.
    Adaptive execution would merge partitions by their size before the copies are made, so their number is set from the rows.
    """
    partitions = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // task_rows)
    placed = rows.repartitionByRange(partitions, *CAMPAIGN_DIMS, *keys)
    kept = {d: F.when(F.col("report").isin([name for name, dims in reports.items() if d in dims]), F.col(d))
            for d in ALL_DIMS if d not in CAMPAIGN_DIMS}
    return placed.select("*", F.explode(F.array(*[F.lit(name) for name in reports])).alias("report")).withColumns(kept)


def user_funnel(wide: DataFrame, reports: Mapping[str, Sequence[str]] = REPORTS, store: bool = True) -> DataFrame:
    """Per report, dimension values and user: the ten additive measures summed over that user's requests.

    Without ``store`` nothing is written, but a copy of each request is shuffled for every report.
    """
    rows = wide.select("user", *ALL_DIMS, *[v.alias(k) for k, v in _measures().items()])
    aggs = [F.sum(m).cast("bigint").alias(m) for m in ADDITIVE_MEASURES]
    out = _expand_reports(rows, reports, ["user"], aggs, store)
    return out.select("report", *ALL_DIMS, "user", *ADDITIVE_MEASURES)


def reports_from_user_funnel(per_user: DataFrame) -> DataFrame:
    """Sum the per-user rows of each report group and count the users behind each measure."""
    aggs = []
    for m in ADDITIVE_MEASURES:
        aggs.append(F.sum(m).cast("bigint").alias(m))
        if m in USER_METRIC_OF:
            aggs.append(F.count_if(F.col(m) > 0).alias(USER_METRIC_OF[m]))
    # Null dimension values are group values of their own; groupBy keeps them apart from other values.
    return per_user.groupBy("report", *ALL_DIMS).agg(*aggs).select("report", *ALL_DIMS, *FUNNEL_METRICS)


def funnel_reports(wide: DataFrame, reports: Mapping[str, Sequence[str]] = REPORTS, store: bool = True) -> DataFrame:
    """The 17 funnel metrics with exact unique users, one row per report and dimension values; ``store`` as in ``user_funnel``."""
    return reports_from_user_funnel(user_funnel(wide, reports, store))


def report_columns(name: str, reports: Mapping[str, Sequence[str]] = REPORTS,
                   metrics: Sequence[str] = FUNNEL_METRICS) -> list[str]:
    """A single report's own columns: its dimensions, then the metrics."""
    return [*reports[name], *metrics]


def single_report(wide: DataFrame, name: str) -> DataFrame:
    """One of the nine reports, with only its own dimensions."""
    out = funnel_reports(wide, {name: REPORTS[name]})
    return out.select(*report_columns(name))


# ---- The 18-metric form -------------------------------------------------------------------------------------------

# The stages whose users the 18-metric report counts from the stage's own rows: (flag column, user column, metric).
_STAGE_USERS = [
    ("impression", "impression_user", "impression_users"),
    ("click", "click_user", "click_users"),
    ("home", "home_user", "home_users"),
    ("download", "download_user", "download_users"),
    ("install", "install_user", "install_users"),
]


def _earliest_user(code: int) -> Column:
    """The user of the earliest action of one type in a group, by the log-row order (``log_ts`` nulls last, then
    the other columns in schema order, nulls first), as a partially combinable ``min`` over a struct."""
    order = [c for c in LOG_COLUMNS[: LOG_COLUMNS.index("user_id") + 1]
             if c not in ("refer_log_id", "action_type", "log_ts")]
    key = F.struct(F.col("log_ts").isNull().alias("_late"), F.col("log_ts"), *[F.col(c) for c in order])
    return F.min(F.when(F.col("action_type") == code, key))["user_id"]


def action_summary(actions: DataFrame) -> DataFrame:
    """One row per referred request: stage flags, the latest download's price, and each stage's user.

    The stage user is the user on the earliest action of that type (one action per request and type), read as
    ``'null'`` when missing. Flags, price and users come from one aggregation over the actions.
    """
    latest_download = F.max(F.when(F.col("action_type") == ACTION_DOWNLOAD, F.struct(
        F.col("log_ts").isNotNull().alias("has_ts"), F.col("log_ts").alias("ts"),
        F.coalesce(F.col("pay_price"), F.lit(0)).alias("price"))))
    stages = ((ACTION_CLICK, "click"), (ACTION_HOME, "home"), (ACTION_DOWNLOAD, "download"), (ACTION_INSTALL, "install"))
    aggs = [F.max(F.when(F.col("action_type") == code, 1).otherwise(0)).alias(name) for code, name in stages]
    aggs += [_earliest_user(code).alias(f"_{name}_user") for code, name in stages]
    summary = (actions.where(F.col("refer_log_id").isNotNull()).groupBy("refer_log_id")
               .agg(*aggs, latest_download.alias("_latest")))
    return summary.select(
        F.col("refer_log_id").alias("log_id"),
        *[F.col(name) for _, name in stages],
        *[F.when(F.col(name) == 1, F.coalesce(F.col(f"_{name}_user"), F.lit("null"))).alias(f"{name}_user")
          for _, name in stages],
        F.coalesce(F.col("_latest.price"), F.lit(0)).cast("bigint").alias("pay_amount"),
        F.lit(1).alias("has_action"),
    )


def extended_wide(requests: DataFrame, impressions: DataFrame, actions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The wide table of the 18-metric report: ``funnel_wide`` plus ``batch_id`` and the user written on each
    stage's own row (the first impression; the first action of each type)."""
    facts = request_facts(requests, tz, extra=["batch_id"])
    impr = first_referrals(impressions, needed=["user_id"]).select(
        F.col("refer_log_id").alias("log_id"),
        F.coalesce(F.col("user_id"), F.lit("null")).alias("impression_user"), F.lit(1).alias("impression"))
    wide = facts.join(impr, "log_id", "left").join(action_summary(actions), "log_id", "left")
    zeros = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("impression", "click", "home", "download", "install",
                                                          "has_action")}
    zeros["pay_amount"] = F.coalesce(F.col("pay_amount"), F.lit(0)).cast("bigint")
    return wide.withColumns(zeros)


def extended_reports(wide: DataFrame, reports: Mapping[str, Sequence[str]] = REPORTS) -> DataFrame:
    """The 18-metric report: request batches and per-stage users taken from each stage's own rows.

    ``wide`` is ``extended_wide``. Each request becomes one row for its user, carrying the additive measures and a
    flag per stage whose own user is that same user; a stage whose user differs adds a row for that user, and a
    batch id adds a row of its own (values are prefixed so users and batches never collide). The rows are
    aggregated per report group and value (sums and flag maxima, combined map-side), then each group counts the
    values behind each flag: all 18 metrics from one two-stage aggregation.
    """
    measures = _measures()
    zero = F.lit(0).cast("bigint")
    flags = ["_r", "_m", "_b", *[f"_{flag}" for flag, _, _ in _STAGE_USERS]]

    def entry(value: Column, set_flags: dict[str, Column], with_measures: bool) -> Column:
        return F.struct(
            value.alias("_value"),
            *[(measures[m] if with_measures else zero).alias(m) for m in ADDITIVE_MEASURES],
            *[set_flags.get(f, F.lit(0)).cast("int").alias(f) for f in flags],
        )

    user = F.col("user")
    own = {"_r": F.lit(1), "_m": F.col("matched")}
    for flag, stage_user, _ in _STAGE_USERS:
        own[f"_{flag}"] = ((F.col(flag) == 1) & (F.col(stage_user) == user)).cast("int")
    entries = [entry(F.concat(F.lit("u"), user), own, True)]
    for flag, stage_user, _ in _STAGE_USERS:
        other = (F.col(flag) == 1) & (F.col(stage_user) != user)
        entries.append(F.when(other, entry(F.concat(F.lit("u"), F.col(stage_user)), {f"_{flag}": F.lit(1)}, False)))
    entries.append(F.when(F.col("batch_id").isNotNull(),
                          entry(F.concat(F.lit("b"), F.col("batch_id")), {"_b": F.lit(1)}, False)))
    exploded = wide.select(*ALL_DIMS, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_e"))
    rows = exploded.select(*ALL_DIMS, "_e.*")
    aggs = [F.sum(m).cast("bigint").alias(m) for m in ADDITIVE_MEASURES] + [F.max(f).alias(f) for f in flags]
    per_value = _expand_reports(rows, reports, ["_value"], aggs, store=True)
    counted = {"request_users": "_r", "match_users": "_m", "request_batches": "_b",
               **{metric: f"_{flag}" for flag, _, metric in _STAGE_USERS}}
    final = [F.sum(m).cast("bigint").alias(m) for m in ADDITIVE_MEASURES]
    final += [F.count_if(F.col(f) == 1).alias(metric) for metric, f in counted.items()]
    return per_value.groupBy("report", *ALL_DIMS).agg(*final).select("report", *ALL_DIMS, *EXTENDED_METRICS)


def funnel_report_extended(requests: DataFrame, impressions: DataFrame, actions: DataFrame, tz: str = DEFAULT_TZ,
                           reports: Mapping[str, Sequence[str]] = REPORTS, engaged_only: bool = False) -> DataFrame:
    """The 18-metric report over the three logs; ``engaged_only`` keeps requests with an impression and an action."""
    wide = extended_wide(requests, impressions, actions, tz)
    if engaged_only:
        wide = wide.where((F.col("impression") == 1) & (F.col("has_action") == 1))
    return extended_reports(wide, reports)


# ---- Request-by-action grain --------------------------------------------------------------------------------------

def _by_action(req: DataFrame, impressions: DataFrame, actions: DataFrame) -> DataFrame:
    """Left-join requests (unique ``log_id``) to their first impression and to one action per action type."""
    impr = first_referrals(impressions, needed=["user_id"]).select(
        F.col("refer_log_id").alias("log_id"), F.col("user_id").alias("impression_user"), F.lit(1).alias("_impr"))
    acts = dedupe_actions(actions.where(F.col("refer_log_id").isNotNull()), needed=["user_id", "pay_price"]).select(
        F.col("refer_log_id").alias("log_id"), "action_type", F.col("user_id").alias("action_user"), "pay_price",
        F.lit(1).alias("_act"))
    out = req.join(impr, "log_id", "left").join(acts, "log_id", "left")
    return out.withColumn("has_impression", F.coalesce(F.col("_impr"), F.lit(0)))


BY_ACTION_COLUMNS = ["log_id", "action_type", "request_user", "impression_user", "action_user", "has_impression",
                     "is_matched", "pay_price"]


def funnel_by_action(requests: DataFrame, impressions: DataFrame, actions: DataFrame) -> DataFrame:
    """A row per request and distinct action type (or one row with a null type), each log keeping its own user."""
    req = first_requests(requests, needed=["is_matched", "user_id"]).select(
        "log_id", F.col("user_id").alias("request_user"), "is_matched")
    return _by_action(req, impressions, actions).select(*BY_ACTION_COLUMNS)


def funnel_engaged(requests: DataFrame, impressions: DataFrame, actions: DataFrame) -> DataFrame:
    """Requests with an impression and at least one action of any type, one row per request and action type.

    Actions of unknown or null type count as actions here; a null type is then a real value of ``action_type``.
    """
    req = first_requests(requests, needed=["is_matched", "user_id"]).select(
        "log_id", F.col("user_id").alias("request_user"), "is_matched")
    rows = _by_action(req, impressions, actions)
    return rows.where((F.col("has_impression") == 1) & (F.col("_act") == 1)).select(*BY_ACTION_COLUMNS)


DETAIL_COLUMNS = ["log_id", "user_id", "is_matched", "strategy_price", "deal_price", "has_impression", "action_type", "pay_price"]


def request_action_rows(requests: DataFrame, impressions: DataFrame, actions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each request-action row with all report dimensions."""
    facts = request_facts(requests, tz, extra=["user_id", "is_matched"])
    return _by_action(facts, impressions, actions).select(*ALL_DIMS, *DETAIL_COLUMNS)


def funnel_detail_rows(rows: DataFrame, reports: Mapping[str, Sequence[str]] = REPORTS) -> DataFrame:
    """Unaggregated report detail: each of the ``request_action_rows`` once per report with that report's dimensions.

    Every report reads ``rows`` by itself, so they should be stored; a filter on ``report`` reads them only once.
    """
    return reduce(DataFrame.unionAll, [
        rows.select(F.lit(name).alias("report"), *[(F.col(d) if d in dims else F.lit(None)).cast(DIM_TYPES[d]).alias(d) for d in ALL_DIMS],
                    *DETAIL_COLUMNS)
        for name, dims in reports.items()])


# ---- Approximate unique users -------------------------------------------------------------------------------------

def approx_reports(wide: DataFrame, reports: Mapping[str, Sequence[str]], lg_k: int = 14) -> DataFrame:
    """Funnel reports whose unique users are HyperLogLog estimates, capped by their count.

    One aggregation per report group, with no per-user stage: a sketch holds at most 2^``lg_k`` registers, so the
    shuffle is bounded by the number of groups rather than users. Sums and counts stay exact. The sketches keep
    small groups as compact coupon lists (nearly exact, and cheap when most groups are small) and switch to dense
    registers only for large ones; 2^14 registers give about 0.8% standard error, so 5% is over six away.
    """
    rows = wide.select(*ALL_DIMS, "user", *[v.alias(k) for k, v in _measures().items()])
    aggs = []
    for m in ADDITIVE_MEASURES:
        aggs.append(F.sum(m).cast("bigint").alias(m))
        if m in USER_METRIC_OF:
            sketch = F.hll_sketch_agg(F.when(F.col(m) > 0, F.concat(F.lit("u"), F.col("user"))), lg_k)  # sketches skip empty strings
            aggs.append(F.hll_sketch_estimate(sketch).cast("double").alias("_est_" + m))
    out = _expand_reports(rows, reports, [], aggs)
    fixed = {USER_METRIC_OF[m]: F.least(F.col("_est_" + m), F.col(m).cast("double")) for m in USER_METRIC_OF}
    return out.withColumns(fixed).select("report", *ALL_DIMS, *FUNNEL_METRICS)
