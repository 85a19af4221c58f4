"""Campaign steering: how often users see a campaign, how late its conversions come, and what an app's ads bring back.

Requests are cut to one per log id and joined to at most one row per request of the other logs, so every join key is unique.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import local_date, local_datetime, nonblank, split_keep
from funnelkit.operators.logs import first_requests
from funnelkit.schemas import ACTION_DOWNLOAD, DEFAULT_TZ, PAYMENT_LAYOUT


def campaign_frequency(requests: DataFrame, impressions: DataFrame, actions: DataFrame) -> DataFrame:
    """Per campaign and number of exposures: the users who saw its ads exactly that often (``users``) and at least that often
    (``reach``), and how many of the former downloaded, and how often.

    A request is one exposure if any impression refers to it, and one download if any download does. Requests without a
    user are left out. Null is a campaign of its own.
    """
    seen = impressions.select(F.col("refer_log_id").alias("log_id"), F.lit(1).alias("exposure"), F.lit(0).alias("download"))
    got = actions.where(F.col("action_type") == ACTION_DOWNLOAD).select(
        F.col("refer_log_id").alias("log_id"), F.lit(0).alias("exposure"), F.lit(1).alias("download"))
    events = seen.unionByName(got).where(F.col("log_id").isNotNull()).groupBy("log_id").agg(
        F.max("exposure").alias("exposure"), F.max("download").alias("download"))
    asked = first_requests(requests, needed=["user_id", "campaign_id"]).where(nonblank("user_id"))
    per_user = asked.join(events, "log_id").groupBy("campaign_id", "user_id").agg(
        F.sum("exposure").alias("exposures"), F.sum("download").alias("downloads"))
    counts = per_user.where(F.col("exposures") > 0).groupBy("campaign_id", "exposures").agg(
        F.count("*").alias("users"), F.count_if(F.col("downloads") > 0).alias("download_users"), F.sum("downloads").alias("downloads"))
    # A campaign has one row for each number of exposures, however many users it has.
    from_top = Window.partitionBy("campaign_id").orderBy(F.desc("exposures"))
    return counts.select("campaign_id", "exposures", "users", F.sum("users").over(from_top).alias("reach"), "download_users", "downloads")


def late_conversions(requests: DataFrame, actions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per request date, campaign and action type: how many requests were first acted on ``lag_days`` days later, and the
    share of all their actions that had come by then (``share_so_far``, 1 at the largest lag).

    Only the earliest action of each type counts for a request. A lag is negative if the action is dated before its request.
    """
    first = actions.where(F.col("action_type").isin(1, 2, 3, 4) & F.col("log_ts").isNotNull() & F.col("refer_log_id").isNotNull()).groupBy(
        F.col("refer_log_id").alias("log_id"), "action_type").agg(F.min("log_ts").alias("acted"))
    asked = first_requests(requests, needed=["log_ts", "campaign_id"]).where(F.col("log_ts").isNotNull())
    lag = F.date_diff(local_datetime("acted", tz).cast("date"), local_datetime("log_ts", tz).cast("date"))
    group = ["report_date", "campaign_id", "action_type"]
    counts = asked.join(first, "log_id").select(local_date("log_ts", tz).alias("report_date"), "campaign_id", "action_type", lag.alias("lag_days"))
    counts = counts.groupBy(*group, "lag_days").agg(F.count("*").alias("actions"))
    # A group has one row for each lag, so these windows stay small.
    of_group = Window.partitionBy(*group)
    so_far = F.sum("actions").over(of_group.orderBy("lag_days")) / F.sum("actions").over(of_group)
    return counts.withColumn("share_so_far", so_far)


def app_payments(lines: DataFrame) -> DataFrame:
    """Successful payments per day and app: their number, and the sum of their amounts in 1/10,000 units.

    Equal lines of one day count once. Amounts are read as digits, never as floating-point numbers; lines with any other
    amount are left out.
    """
    fields = split_keep("line", "\t")
    field = lambda name: F.get(fields, PAYMENT_LAYOUT.index(name))
    rows = lines.select("pay_day", "line").distinct().select(
        F.col("pay_day").alias("day"), field("app_id").alias("app_id"), field("amount").alias("amount"), field("status").alias("status"))
    rows = rows.where(nonblank("app_id") & (F.col("status") == "SUCCESS") & F.col("amount").rlike(r"\A[0-9]{1,12}(\.[0-9]{1,4})?\z"))
    part = lambda i: F.coalesce(F.get(F.split("amount", r"\."), i), F.lit(""))
    units = F.concat(part(0), F.rpad(part(1), 4, "0")).cast("bigint")
    return rows.groupBy("day", "app_id").agg(F.count("*").alias("payments"), F.sum(units).alias("revenue"))


def app_ad_returns(requests: DataFrame, actions: DataFrame, payment_lines: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per day and app: what its ads cost and how many requests led to a download, next to what users paid in the app.

    Days and apps that only one side has get zeros for the other. ``return_ratio`` is null where the ads cost nothing.
    """
    got = actions.where((F.col("action_type") == ACTION_DOWNLOAD) & F.col("refer_log_id").isNotNull()).select(
        F.col("refer_log_id").alias("log_id"), F.lit(1).alias("download")).distinct()
    asked = first_requests(requests, needed=["log_ts", "app_id", "deal_price"]).where(F.col("log_ts").isNotNull() & F.col("app_id").isNotNull())
    day = F.date_format(local_datetime("log_ts", tz), "yyyyMMdd")
    ads = asked.join(got, "log_id", "left").groupBy(day.alias("day"), F.col("app_id").cast("string").alias("app_id")).agg(
        F.sum(F.coalesce("deal_price", F.lit(0))).alias("deal_amount"), F.count("download").alias("downloads"))
    both = ads.join(app_payments(payment_lines), ["day", "app_id"], "full").na.fill(0, ["deal_amount", "downloads", "payments", "revenue"])
    return both.select("day", "app_id", "deal_amount", "downloads", "payments", "revenue",
                       (F.col("revenue") / F.nullif("deal_amount", F.lit(0))).alias("return_ratio"))


def compared_keyword(keyword: str) -> Column:
    """A keyword without outer spaces and with A-Z in lower case; everything else counts."""
    return F.translate(F.trim(keyword), ascii_uppercase, ascii_lowercase)


def keyword_opportunities(requests: DataFrame, keyword_days: DataFrame) -> DataFrame:
    """Per searched keyword: the searches, those that brought no ad and their users, and what clicks on the keyword cost.

    Keywords are compared by ``compared_keyword``. Those never searched have no row. ``cost_per_click`` is null without clicks.
    """
    searched = first_requests(requests, needed=["is_matched", "user_id", "search_keywords"]).select(
        compared_keyword("search_keywords").alias("keyword"), "user_id", (~F.col("is_matched").eqNullSafe(1)).alias("unfilled"))
    # Users are counted in two steps, so a keyword that most searches share is spread over its users.
    per_user = searched.where(nonblank("keyword")).groupBy("keyword", "user_id").agg(
        F.count("*").alias("searches"), F.count_if("unfilled").alias("unfilled"))
    searches = per_user.groupBy("keyword").agg(
        F.sum("searches").alias("searches"), F.sum("unfilled").alias("unfilled"),
        F.count_if(nonblank("user_id") & (F.col("unfilled") > 0)).alias("unfilled_users"))
    prices = keyword_days.groupBy(compared_keyword("keyword").alias("keyword")).agg(F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost"))
    both = searches.join(prices, "keyword", "left").na.fill(0, ["clicks", "cost"])
    return both.withColumn("cost_per_click", F.col("cost") / F.nullif("clicks", F.lit(0)))
