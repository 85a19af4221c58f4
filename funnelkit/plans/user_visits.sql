-- Rows of the three logs per user, cut into visits where more than 30 minutes pass without a row.
-- DuckDB dialect over views named after the tables.
WITH req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY
      log_ts ASC NULLS LAST, batch_id ASC NULLS FIRST, refer_log_id ASC NULLS FIRST, ad_source_id ASC NULLS
      FIRST, match_order ASC NULLS FIRST, app_id ASC NULLS FIRST, source_product_id ASC NULLS FIRST,
      source_app_id ASC NULLS FIRST, creative_click_url ASC NULLS FIRST, campaign_id ASC NULLS FIRST,
      strategy_id ASC NULLS FIRST, creative_id ASC NULLS FIRST, media_id ASC NULLS FIRST, ad_pos_id ASC NULLS
      FIRST, strategy_price ASC NULLS FIRST, deal_price ASC NULLS FIRST, pay_price ASC NULLS FIRST,
      encode_adsource ASC NULLS FIRST, decode_adsource ASC NULLS FIRST, log_type ASC NULLS FIRST, match_type ASC
      NULLS FIRST, is_matched ASC NULLS FIRST, is_impression ASC NULLS FIRST, is_click ASC NULLS FIRST,
      action_type ASC NULLS FIRST, is_home ASC NULLS FIRST, is_download ASC NULLS FIRST, is_install ASC NULLS
      FIRST, log_date ASC NULLS FIRST, log_time ASC NULLS FIRST, user_ip ASC NULLS FIRST, country ASC NULLS
      FIRST, province ASC NULLS FIRST, city ASC NULLS FIRST, user_id ASC NULLS FIRST, user_phone ASC NULLS
      FIRST, user_agent ASC NULLS FIRST, user_os ASC NULLS FIRST, user_device_brand ASC NULLS FIRST,
      user_device_model ASC NULLS FIRST, user_language ASC NULLS FIRST, user_display_size ASC NULLS FIRST,
      user_network ASC NULLS FIRST, device_apps ASC NULLS FIRST, search_keywords ASC NULLS FIRST, cheat_type ASC
      NULLS FIRST) AS rn
    FROM ad_requests WHERE log_id IS NOT NULL) WHERE rn = 1
),
imp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY
      log_ts ASC NULLS LAST, batch_id ASC NULLS FIRST, refer_log_id ASC NULLS FIRST, ad_source_id ASC NULLS
      FIRST, match_order ASC NULLS FIRST, app_id ASC NULLS FIRST, source_product_id ASC NULLS FIRST,
      source_app_id ASC NULLS FIRST, creative_click_url ASC NULLS FIRST, campaign_id ASC NULLS FIRST,
      strategy_id ASC NULLS FIRST, creative_id ASC NULLS FIRST, media_id ASC NULLS FIRST, ad_pos_id ASC NULLS
      FIRST, strategy_price ASC NULLS FIRST, deal_price ASC NULLS FIRST, pay_price ASC NULLS FIRST,
      encode_adsource ASC NULLS FIRST, decode_adsource ASC NULLS FIRST, log_type ASC NULLS FIRST, match_type ASC
      NULLS FIRST, is_matched ASC NULLS FIRST, is_impression ASC NULLS FIRST, is_click ASC NULLS FIRST,
      action_type ASC NULLS FIRST, is_home ASC NULLS FIRST, is_download ASC NULLS FIRST, is_install ASC NULLS
      FIRST, log_date ASC NULLS FIRST, log_time ASC NULLS FIRST, user_ip ASC NULLS FIRST, country ASC NULLS
      FIRST, province ASC NULLS FIRST, city ASC NULLS FIRST, user_id ASC NULLS FIRST, user_phone ASC NULLS
      FIRST, user_agent ASC NULLS FIRST, user_os ASC NULLS FIRST, user_device_brand ASC NULLS FIRST,
      user_device_model ASC NULLS FIRST, user_language ASC NULLS FIRST, user_display_size ASC NULLS FIRST,
      user_network ASC NULLS FIRST, device_apps ASC NULLS FIRST, search_keywords ASC NULLS FIRST, cheat_type ASC
      NULLS FIRST) AS rn
    FROM ad_impressions WHERE log_id IS NOT NULL) WHERE rn = 1
),
act AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY
      log_ts ASC NULLS LAST, batch_id ASC NULLS FIRST, refer_log_id ASC NULLS FIRST, ad_source_id ASC NULLS
      FIRST, match_order ASC NULLS FIRST, app_id ASC NULLS FIRST, source_product_id ASC NULLS FIRST,
      source_app_id ASC NULLS FIRST, creative_click_url ASC NULLS FIRST, campaign_id ASC NULLS FIRST,
      strategy_id ASC NULLS FIRST, creative_id ASC NULLS FIRST, media_id ASC NULLS FIRST, ad_pos_id ASC NULLS
      FIRST, strategy_price ASC NULLS FIRST, deal_price ASC NULLS FIRST, pay_price ASC NULLS FIRST,
      encode_adsource ASC NULLS FIRST, decode_adsource ASC NULLS FIRST, log_type ASC NULLS FIRST, match_type ASC
      NULLS FIRST, is_matched ASC NULLS FIRST, is_impression ASC NULLS FIRST, is_click ASC NULLS FIRST,
      action_type ASC NULLS FIRST, is_home ASC NULLS FIRST, is_download ASC NULLS FIRST, is_install ASC NULLS
      FIRST, log_date ASC NULLS FIRST, log_time ASC NULLS FIRST, user_ip ASC NULLS FIRST, country ASC NULLS
      FIRST, province ASC NULLS FIRST, city ASC NULLS FIRST, user_id ASC NULLS FIRST, user_phone ASC NULLS
      FIRST, user_agent ASC NULLS FIRST, user_os ASC NULLS FIRST, user_device_brand ASC NULLS FIRST,
      user_device_model ASC NULLS FIRST, user_language ASC NULLS FIRST, user_display_size ASC NULLS FIRST,
      user_network ASC NULLS FIRST, device_apps ASC NULLS FIRST, search_keywords ASC NULLS FIRST, cheat_type ASC
      NULLS FIRST) AS rn
    FROM ad_actions WHERE log_id IS NOT NULL) WHERE rn = 1
),
events AS (
  SELECT *, log_ts - lag(log_ts) OVER (PARTITION BY user_id ORDER BY log_ts) AS pause FROM (
    SELECT user_id, log_ts, 'r' AS kind, 0 AS a FROM req UNION ALL SELECT user_id, log_ts, 'i', 0 FROM imp
    UNION ALL SELECT user_id, log_ts, 'a', action_type FROM act) WHERE log_ts IS NOT NULL AND user_id <> ''
),
visits AS (SELECT *, count(*) FILTER (pause > 30 * 60000) OVER (PARTITION BY user_id ORDER BY log_ts) AS visit FROM events)
SELECT user_id, min(log_ts) AS visit_start, max(log_ts) AS visit_end, count(*) FILTER (kind = 'r') AS requests,
       count(*) FILTER (kind = 'i') AS impressions, count(*) FILTER (a = 1) AS clicks, count(*) FILTER (a = 2) AS home_visits,
       count(*) FILTER (a = 3) AS downloads, count(*) FILTER (a = 4) AS installs, min(log_ts) FILTER (a = 3) AS first_download
FROM visits GROUP BY user_id, visit
