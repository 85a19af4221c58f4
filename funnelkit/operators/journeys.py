"""What single users do over time: their visits, and the ads that they saw before a download.

Users differ widely in size, so times are cut into slices first: rows of a slice are aggregated before they are shuffled, and
only slices, whose number is bounded by the time that the logs cover, are put in order for each user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import nonblank
from funnelkit.operators.dedup import earliest_log_rows
from funnelkit.operators.logs import first_requests
from funnelkit.schemas import ACTION_CLICK, ACTION_DOWNLOAD, ACTION_HOME, ACTION_INSTALL
from funnelkit.session import checkpoint_root

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS


def _slice(ts: Column, width: int) -> Column:
    """Start of the slice of ``width`` milliseconds that holds ``ts``."""
    return ts - F.pmod(ts, F.lit(width).cast("bigint"))


def user_visits(requests: DataFrame, impressions: DataFrame, actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits: rows of the three logs with no more than ``gap_minutes`` from one to the next.

    Every log counts one row per non-null ``log_id``, the earliest. Rows without a time or a user are left out. Actions of
    unknown type lengthen a visit but are not counted.
    """
    gap = gap_minutes * MINUTE_MS
    counted = {"clicks": ACTION_CLICK, "home_visits": ACTION_HOME, "downloads": ACTION_DOWNLOAD, "installs": ACTION_INSTALL}
    rows = None
    for log, kind in ((requests, "requests"), (impressions, "impressions"), (actions, "actions")):
        action = ["action_type"] if kind == "actions" else []
        kept = earliest_log_rows(log, ["log_id"], needed=["log_ts", "user_id", *action], nonnull=["log_id"])
        part = kept.select("user_id", "log_ts", F.lit(kind).alias("kind"), F.col("action_type") if action else F.lit(None).cast("int").alias("action_type"))
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.where(F.col("log_ts").isNotNull() & nonblank("user_id"))

    # Rows of one slice as wide as the gap always belong to one visit.
    counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in ("requests", "impressions")]
    counts += [F.count_if(F.col("action_type") == code).alias(name) for name, code in counted.items()]
    slices = rows.groupBy("user_id", _slice(F.col("log_ts"), gap).alias("slice")).agg(
        F.min("log_ts").alias("visit_start"), F.max("log_ts").alias("visit_end"), *counts,
        F.min(F.when(F.col("action_type") == ACTION_DOWNLOAD, F.col("log_ts"))).alias("first_download"))
    in_time = Window.partitionBy("user_id").orderBy("slice")
    pause = F.col("visit_start") - F.lag("visit_end").over(in_time)
    numbered = slices.withColumn("begins", (pause > gap).cast("int")).withColumn("visit", F.sum(F.coalesce("begins", F.lit(0))).over(in_time))
    sums = [F.sum(name).alias(name) for name in ("requests", "impressions", *counted)]
    return numbered.groupBy("user_id", "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), *sums,
        F.min("first_download").alias("first_download")).drop("visit")


def sums_before(marks: DataFrame, probes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each probe with the sums of ``values`` over the marks of its ``keys`` that have a smaller ``ts`` (0 if none).

    Running sums start anew in every hour and are raised by the totals of the hours before, so the marks of one key are
    spread over many tasks. Keys must not be null.
    """
    rows = marks.select(*keys, "ts", *values, F.lit(False).alias("_probe")).unionByName(
        probes.withColumn("_probe", F.lit(True)), allowMissingColumns=True).withColumn("_hour", _slice(F.col("ts"), HOUR_MS))
    hours = rows.groupBy(*keys, "_hour").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier_hours = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*keys, "_hour", *[F.sum(f"_{v}").over(earlier_hours).alias(f"_{v}") for v in values])
    earlier = Window.partitionBy(*keys, "_hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumns({v: F.sum(v).over(earlier) for v in values}).where("_probe").join(hours, [*keys, "_hour"])
    total = {v: F.coalesce(v, F.lit(0)) + F.coalesce(f"_{v}", F.lit(0)) for v in values}
    return summed.withColumns(total).select(*probes.columns, *values)


def _span(start: Column, end: Column) -> Column:
    """Two probes whose signed sums give the marks from ``start`` to before ``end``."""
    return F.explode(F.array(F.struct(end.alias("ts"), F.lit(1).alias("sign")), F.struct(start.alias("ts"), F.lit(-1).alias("sign"))))


def shared_download_credit(requests: DataFrame, impressions: DataFrame, actions: DataFrame, window_hours: int = 72) -> DataFrame:
    """Per campaign and media: the downloads that its ads preceded, how many of these came from its own ads, and its credit.

    A contact is a request with an impression. A download shares a credit of 1 equally among all contacts that its user had
    with its app in the ``window_hours`` before it, both ends included. Downloads without contacts give no credit. Null is a
    campaign or media of its own; requests without user, app or time are left out.

    Contacts and downloads are never paired: their numbers within a span are differences of running sums.
    """
    checkpoint_root(requests.sparkSession)
    window = window_hours * HOUR_MS
    seen = impressions.select(F.col("refer_log_id").alias("log_id"), F.lit(True).alias("seen"), F.lit(None).cast("bigint").alias("got"))
    got = actions.where(F.col("action_type") == ACTION_DOWNLOAD).select(
        F.col("refer_log_id").alias("log_id"), F.lit(False).alias("seen"), F.col("log_ts").alias("got"))
    events = seen.unionByName(got).where(F.col("log_id").isNotNull()).groupBy("log_id").agg(F.max("seen").alias("seen"), F.min("got").alias("got"))
    asked = first_requests(requests, needed=["user_id", "app_id", "log_ts", "campaign_id", "media_id"]).where(
        nonblank("user_id") & F.col("app_id").isNotNull() & F.col("log_ts").isNotNull())
    user_app = ["user_id", "app_id"]
    # A struct of nulls equals another one, so places can be join keys.
    ads = asked.join(events, "log_id").select(
        *user_app, F.struct("campaign_id", "media_id").alias("place"), "log_id", "log_ts", "seen", "got").checkpoint()
    contacts = ads.where("seen").select(*user_app, "place", F.col("log_ts").alias("ts"), F.lit(1).alias("contacts"))
    downloads = ads.where(F.col("got").isNotNull())

    def with_contacts(keys: Sequence[str]) -> DataFrame:
        probes = downloads.select(*user_app, "place", "log_id", "got", _span(F.col("got") - window, F.col("got") + 1)).select(
            *user_app, "place", "log_id", "got", "col.ts", "col.sign")
        found = sums_before(contacts, probes, keys, ["contacts"])
        return found.groupBy(*user_app, "place", "log_id", "got").agg(F.sum(F.col("sign") * F.col("contacts")).alias("contacts")).where("contacts > 0")

    own = with_contacts([*user_app, "place"]).groupBy("place").agg(F.count("*").alias("own_downloads"))
    shared = with_contacts(user_app).select(*user_app, F.col("got").alias("ts"), F.lit(1).alias("downloads"), (1 / F.col("contacts")).alias("credit"))

    # Contacts of one place in one short slice have overlapping windows, so a download is counted for the last slice before it.
    visit = [*user_app, "place", "slice"]
    sliced = contacts.withColumn("slice", _slice(F.col("ts"), max(1, min(HOUR_MS, window))))
    spans = sliced.groupBy(*visit).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    following = F.lead("first").over(Window.partitionBy(*user_app, "place").orderBy("slice"))
    spans = spans.withColumn("end", F.least(F.col("last") + window + 1, following))
    probes = spans.select(*visit, F.lit(True).alias("whole"), _span(F.col("first"), F.col("end"))).unionByName(
        sliced.select(*visit, F.lit(False).alias("whole"), _span(F.col("ts"), F.col("ts") + window + 1)))
    probes = probes.select(*visit, "whole", "col.ts", "col.sign")
    found = sums_before(shared, probes, user_app, ["downloads", "credit"])
    per_slice = found.groupBy(*visit).agg(
        F.sum(F.when(F.col("whole"), F.col("sign") * F.col("downloads"))).alias("downloads"),
        F.sum(F.when(~F.col("whole"), F.col("sign") * F.col("credit"))).alias("credit"))
    per_place = per_slice.where("downloads > 0 OR credit > 1e-12").groupBy("place").agg(
        F.sum("downloads").alias("assisted_downloads"), F.sum("credit").alias("credit"))
    return per_place.join(own, "place", "left").select(
        "place.campaign_id", "place.media_id", "assisted_downloads", F.coalesce("own_downloads", F.lit(0)).alias("own_downloads"), "credit")
