-- Each distinct request with a flag for any impression referring to it.
-- DuckDB dialect over views named after the tables; report time zone UTC+8.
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
imp AS (SELECT DISTINCT refer_log_id AS log_id FROM ad_impressions WHERE refer_log_id IS NOT NULL)
SELECT r.log_id, r.user_id, CASE WHEN imp.log_id IS NULL THEN 0 ELSE 1 END AS has_impression
FROM req r LEFT JOIN imp USING (log_id)
