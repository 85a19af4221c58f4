"""Schemas, enums and report specifications shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The flat ad-log record shared by requests, impressions and actions: (snake_case column, type, camelCase JSON field).
# The JSON names are the collector's, including its spellings "sourcePorductId" and "usernetWork".
LOG_FIELDS: list[tuple[str, T.DataType, str]] = [
    ("log_id", T.StringType(), "appStoreLogId"),
    ("batch_id", T.StringType(), "batchLogId"),
    ("refer_log_id", T.StringType(), "referLogId"),
    ("ad_source_id", T.StringType(), "originAdsourceId"),
    ("match_order", T.IntegerType(), "matchOrder"),
    ("app_id", T.LongType(), "appId"),
    ("source_product_id", T.StringType(), "sourcePorductId"),
    ("source_app_id", T.StringType(), "sourceAppId"),
    ("creative_click_url", T.StringType(), "creativeClickUrl"),
    ("campaign_id", T.LongType(), "campaignId"),
    ("strategy_id", T.LongType(), "strategyId"),
    ("creative_id", T.LongType(), "creativeId"),
    ("media_id", T.LongType(), "mediaId"),
    ("ad_pos_id", T.LongType(), "adPosId"),
    ("strategy_price", T.LongType(), "strategyPrice"),
    ("deal_price", T.LongType(), "dealPrice"),
    ("pay_price", T.LongType(), "payPrice"),
    ("encode_adsource", T.StringType(), "encodeAdsource"),
    ("decode_adsource", T.StringType(), "decodeAdsource"),
    ("log_type", T.IntegerType(), "logType"),
    ("match_type", T.IntegerType(), "matchType"),
    ("is_matched", T.IntegerType(), "isMatched"),
    ("is_impression", T.IntegerType(), "isImpression"),
    ("is_click", T.IntegerType(), "isClick"),
    ("action_type", T.IntegerType(), "actionType"),
    ("is_home", T.IntegerType(), "isHome"),
    ("is_download", T.IntegerType(), "isDownload"),
    ("is_install", T.IntegerType(), "isInstall"),
    ("log_ts", T.LongType(), "logTimestamp"),
    ("log_date", T.StringType(), "logDate"),
    ("log_time", T.StringType(), "logTime"),
    ("user_ip", T.StringType(), "userIp"),
    ("country", T.StringType(), "zoneCountry"),
    ("province", T.StringType(), "zoneProvince"),
    ("city", T.StringType(), "zoneCity"),
    ("user_id", T.StringType(), "userId"),
    ("user_phone", T.StringType(), "userPhone"),
    ("user_agent", T.StringType(), "userAgent"),
    ("user_os", T.StringType(), "userOs"),
    ("user_device_brand", T.StringType(), "userDeviceBrand"),
    ("user_device_model", T.StringType(), "userDeviceModel"),
    ("user_language", T.StringType(), "userLanguage"),
    ("user_display_size", T.StringType(), "userDisplaySize"),
    ("user_network", T.StringType(), "usernetWork"),
    ("device_apps", T.StringType(), "deviceApps"),
    ("search_keywords", T.StringType(), "searchKeyWords"),
    ("cheat_type", T.IntegerType(), "cheatType"),
]

LOG_COLUMNS: list[str] = [name for name, _, _ in LOG_FIELDS]

LOG_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype, _ in LOG_FIELDS])

# The JSON-lines form of the log, bound by the collector's field names.
JSON_LOG_SCHEMA = T.StructType([T.StructField(json_name, dtype, True) for _, dtype, json_name in LOG_FIELDS])

# log_type values
LOG_TYPE_REQUEST, LOG_TYPE_IMPRESSION, LOG_TYPE_ACTION = 1, 2, 3

# action_type values: 0 invalid, 1 click, 2 home-page visit, 3 download, 4 install
ACTION_CLICK, ACTION_HOME, ACTION_DOWNLOAD, ACTION_INSTALL = 1, 2, 3, 4

# Path prefixes of the three logs in collected feeds, and the log each names.
LOG_KINDS = {"match": "request", "impre": "impression", "action": "action"}

DEFAULT_TZ = "UTC+8"

# Report dimensions, in the column order of every report output.
CAMPAIGN_DIMS = ["report_date", "campaign_id", "strategy_id", "creative_id", "ad_source_id"]
MEDIA_DIMS = ["media_id", "ad_pos_id"]
ZONE_DIMS = ["country", "province", "city"]
SEGMENT_DIMS = ["hour"]
ALL_DIMS = CAMPAIGN_DIMS + MEDIA_DIMS + ZONE_DIMS + SEGMENT_DIMS

# The nine daily reports: name -> dimensions it groups by ("segment" is the hour of day).
REPORTS: dict[str, list[str]] = {
    "campaign": CAMPAIGN_DIMS,
    "campaign_segment": CAMPAIGN_DIMS + SEGMENT_DIMS,
    "campaign_zone": CAMPAIGN_DIMS + ZONE_DIMS,
    "media": CAMPAIGN_DIMS + MEDIA_DIMS,
    "media_segment": CAMPAIGN_DIMS + MEDIA_DIMS + SEGMENT_DIMS,
    "media_zone": CAMPAIGN_DIMS + MEDIA_DIMS + ZONE_DIMS,
    "independent": ["report_date"],
    "independent_segment": ["report_date"] + SEGMENT_DIMS,
    "independent_zone": ["report_date"] + ZONE_DIMS,
}

DIM_TYPES: dict[str, str] = {
    "report_date": "string", "campaign_id": "bigint", "strategy_id": "bigint", "creative_id": "bigint",
    "ad_source_id": "string", "media_id": "bigint", "ad_pos_id": "bigint", "country": "string",
    "province": "string", "city": "string", "hour": "string",
}

# The 17 funnel metrics in output order; each *_users column counts the distinct users behind the measure before it.
FUNNEL_METRICS = [
    "requests", "request_users", "matches", "match_users", "bid_amount", "deal_amount",
    "impressions", "impression_users", "clicks", "click_users", "home_visits", "home_users",
    "downloads", "download_users", "pay_amount", "installs", "install_users",
]

# The ten additive measures summed per user, and the distinct-user metric each one feeds.
ADDITIVE_MEASURES = [
    "requests", "matches", "bid_amount", "deal_amount", "impressions", "clicks",
    "home_visits", "downloads", "pay_amount", "installs",
]
USER_METRIC_OF = {
    "requests": "request_users", "matches": "match_users", "impressions": "impression_users",
    "clicks": "click_users", "home_visits": "home_users", "downloads": "download_users", "installs": "install_users",
}

# The 18-metric form inserts distinct request batches third.
EXTENDED_METRICS = FUNNEL_METRICS[:2] + ["request_batches"] + FUNNEL_METRICS[2:]

# Request fields that log enrichment copies onto an action or impression; the other 31 stay the event's own.
REQUEST_CONTEXT_COLUMNS = [
    "media_id", "log_date", "log_time", "user_ip", "country", "province", "city", "user_id", "user_phone",
    "user_agent", "user_os", "user_device_brand", "user_device_model", "user_language", "user_display_size",
    "user_network",
]

# Positional layout of the tab-separated payment export.
PAYMENT_LAYOUT = ["order_no", "app_id", "channel", "phone", "email", "amount", "pay_time", "status"]

# CRM and tag export widths and the position of the phone in each.
CRM_WIDTH, CRM_PHONE = 49, 1
TAG_WIDTH, TAG_PHONE = 223, 221
PHONE_LENGTH = 11
