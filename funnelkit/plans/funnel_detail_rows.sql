-- Request-action rows copied once per report with that report's dimensions.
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
facts AS (
  SELECT log_id, strftime((epoch_ms(log_ts) + INTERVAL 8 HOUR), '%Y-%m-%d') AS report_date, campaign_id, strategy_id, creative_id, ad_source_id,
         media_id, ad_pos_id, country, province, city, strftime((epoch_ms(log_ts) + INTERVAL 8 HOUR), '%H') AS hour,
         coalesce(user_id, 'null') AS uid, CASE WHEN is_matched = 1 THEN 1 ELSE 0 END AS matched,
         strategy_price, deal_price, batch_id, user_id, is_matched
  FROM req
),
imp1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY refer_log_id ORDER BY
      log_ts ASC NULLS LAST, log_id ASC NULLS FIRST, batch_id ASC NULLS FIRST, ad_source_id ASC NULLS FIRST,
      match_order ASC NULLS FIRST, app_id ASC NULLS FIRST, source_product_id ASC NULLS FIRST, source_app_id ASC
      NULLS FIRST, creative_click_url ASC NULLS FIRST, campaign_id ASC NULLS FIRST, strategy_id ASC NULLS FIRST,
      creative_id ASC NULLS FIRST, media_id ASC NULLS FIRST, ad_pos_id ASC NULLS FIRST, strategy_price ASC NULLS
      FIRST, deal_price ASC NULLS FIRST, pay_price ASC NULLS FIRST, encode_adsource ASC NULLS FIRST,
      decode_adsource ASC NULLS FIRST, log_type ASC NULLS FIRST, match_type ASC NULLS FIRST, is_matched ASC
      NULLS FIRST, is_impression ASC NULLS FIRST, is_click ASC NULLS FIRST, action_type ASC NULLS FIRST, is_home
      ASC NULLS FIRST, is_download ASC NULLS FIRST, is_install ASC NULLS FIRST, log_date ASC NULLS FIRST,
      log_time ASC NULLS FIRST, user_ip ASC NULLS FIRST, country ASC NULLS FIRST, province ASC NULLS FIRST, city
      ASC NULLS FIRST, user_id ASC NULLS FIRST, user_phone ASC NULLS FIRST, user_agent ASC NULLS FIRST, user_os
      ASC NULLS FIRST, user_device_brand ASC NULLS FIRST, user_device_model ASC NULLS FIRST, user_language ASC
      NULLS FIRST, user_display_size ASC NULLS FIRST, user_network ASC NULLS FIRST, device_apps ASC NULLS FIRST,
      search_keywords ASC NULLS FIRST, cheat_type ASC NULLS FIRST) AS rn
    FROM ad_impressions WHERE refer_log_id IS NOT NULL) WHERE rn = 1
),
act1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY refer_log_id, action_type ORDER BY
      log_ts ASC NULLS LAST, log_id ASC NULLS FIRST, batch_id ASC NULLS FIRST, ad_source_id ASC NULLS FIRST,
      match_order ASC NULLS FIRST, app_id ASC NULLS FIRST, source_product_id ASC NULLS FIRST, source_app_id ASC
      NULLS FIRST, creative_click_url ASC NULLS FIRST, campaign_id ASC NULLS FIRST, strategy_id ASC NULLS FIRST,
      creative_id ASC NULLS FIRST, media_id ASC NULLS FIRST, ad_pos_id ASC NULLS FIRST, strategy_price ASC NULLS
      FIRST, deal_price ASC NULLS FIRST, pay_price ASC NULLS FIRST, encode_adsource ASC NULLS FIRST,
      decode_adsource ASC NULLS FIRST, log_type ASC NULLS FIRST, match_type ASC NULLS FIRST, is_matched ASC
      NULLS FIRST, is_impression ASC NULLS FIRST, is_click ASC NULLS FIRST, is_home ASC NULLS FIRST, is_download
      ASC NULLS FIRST, is_install ASC NULLS FIRST, log_date ASC NULLS FIRST, log_time ASC NULLS FIRST, user_ip
      ASC NULLS FIRST, country ASC NULLS FIRST, province ASC NULLS FIRST, city ASC NULLS FIRST, user_id ASC
      NULLS FIRST, user_phone ASC NULLS FIRST, user_agent ASC NULLS FIRST, user_os ASC NULLS FIRST,
      user_device_brand ASC NULLS FIRST, user_device_model ASC NULLS FIRST, user_language ASC NULLS FIRST,
      user_display_size ASC NULLS FIRST, user_network ASC NULLS FIRST, device_apps ASC NULLS FIRST,
      search_keywords ASC NULLS FIRST, cheat_type ASC NULLS FIRST) AS rn
    FROM ad_actions WHERE refer_log_id IS NOT NULL) WHERE rn = 1
),
byact AS (
  SELECT r.log_id, a.action_type, r.user_id AS request_user, i.user_id AS impression_user, a.user_id AS action_user,
         CASE WHEN i.refer_log_id IS NULL THEN 0 ELSE 1 END AS has_impression, r.is_matched, a.pay_price,
         a.refer_log_id IS NOT NULL AS has_act
  FROM req r LEFT JOIN imp1 i ON i.refer_log_id = r.log_id LEFT JOIN act1 a ON a.refer_log_id = r.log_id
)
SELECT 'campaign' AS report, report_date, campaign_id, strategy_id, creative_id, ad_source_id, CAST(NULL AS BIGINT) AS media_id,
       CAST(NULL AS BIGINT) AS ad_pos_id, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS province,
       CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS hour,
       f.log_id, f.user_id, f.is_matched, f.strategy_price, f.deal_price, b.has_impression, b.action_type, b.pay_price
FROM byact b JOIN facts f USING (log_id)
UNION ALL
SELECT 'campaign_segment' AS report, report_date, campaign_id, strategy_id, creative_id, ad_source_id, CAST(NULL AS BIGINT) AS media_id,
       CAST(NULL AS BIGINT) AS ad_pos_id, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS province,
       CAST(NULL AS VARCHAR) AS city, hour,
       f.log_id, f.user_id, f.is_matched, f.strategy_price, f.deal_price, b.has_impression, b.action_type, b.pay_price
FROM byact b JOIN facts f USING (log_id)
UNION ALL
SELECT 'campaign_zone' AS report, report_date, campaign_id, strategy_id, creative_id, ad_source_id, CAST(NULL AS BIGINT) AS media_id,
       CAST(NULL AS BIGINT) AS ad_pos_id, country, province, city, CAST(NULL AS VARCHAR) AS hour,
       f.log_id, f.user_id, f.is_matched, f.strategy_price, f.deal_price, b.has_impression, b.action_type, b.pay_price
FROM byact b JOIN facts f USING (log_id)
UNION ALL
SELECT 'media' AS report, report_date, campaign_id, strategy_id, creative_id, ad_source_id, media_id, ad_pos_id, CAST(NULL AS
       VARCHAR) AS country, CAST(NULL AS VARCHAR) AS province, CAST(NULL AS VARCHAR) AS city, CAST(NULL AS
       VARCHAR) AS hour,
       f.log_id, f.user_id, f.is_matched, f.strategy_price, f.deal_price, b.has_impression, b.action_type, b.pay_price
FROM byact b JOIN facts f USING (log_id)
UNION ALL
SELECT 'media_segment' AS report, report_date, campaign_id, strategy_id, creative_id, ad_source_id, media_id, ad_pos_id, CAST(NULL AS
       VARCHAR) AS country, CAST(NULL AS VARCHAR) AS province, CAST(NULL AS VARCHAR) AS city, hour,
       f.log_id, f.user_id, f.is_matched, f.strategy_price, f.deal_price, b.has_impression, b.action_type, b.pay_price
FROM byact b JOIN facts f USING (log_id)
UNION ALL
SELECT 'media_zone' AS report, report_date, campaign_id, strategy_id, creative_id, ad_source_id, media_id, ad_pos_id, country, province,
       city, CAST(NULL AS VARCHAR) AS hour,
       f.log_id, f.user_id, f.is_matched, f.strategy_price, f.deal_price, b.has_impression, b.action_type, b.pay_price
FROM byact b JOIN facts f USING (log_id)
UNION ALL
SELECT 'independent' AS report, report_date, CAST(NULL AS BIGINT) AS campaign_id, CAST(NULL AS BIGINT) AS strategy_id, CAST(NULL AS
       BIGINT) AS creative_id, CAST(NULL AS VARCHAR) AS ad_source_id, CAST(NULL AS BIGINT) AS media_id,
       CAST(NULL AS BIGINT) AS ad_pos_id, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS province,
       CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS hour,
       f.log_id, f.user_id, f.is_matched, f.strategy_price, f.deal_price, b.has_impression, b.action_type, b.pay_price
FROM byact b JOIN facts f USING (log_id)
UNION ALL
SELECT 'independent_segment' AS report, report_date, CAST(NULL AS BIGINT) AS campaign_id, CAST(NULL AS BIGINT) AS strategy_id, CAST(NULL AS
       BIGINT) AS creative_id, CAST(NULL AS VARCHAR) AS ad_source_id, CAST(NULL AS BIGINT) AS media_id,
       CAST(NULL AS BIGINT) AS ad_pos_id, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS province,
       CAST(NULL AS VARCHAR) AS city, hour,
       f.log_id, f.user_id, f.is_matched, f.strategy_price, f.deal_price, b.has_impression, b.action_type, b.pay_price
FROM byact b JOIN facts f USING (log_id)
UNION ALL
SELECT 'independent_zone' AS report, report_date, CAST(NULL AS BIGINT) AS campaign_id, CAST(NULL AS BIGINT) AS strategy_id, CAST(NULL AS
       BIGINT) AS creative_id, CAST(NULL AS VARCHAR) AS ad_source_id, CAST(NULL AS BIGINT) AS media_id,
       CAST(NULL AS BIGINT) AS ad_pos_id, country, province, city, CAST(NULL AS VARCHAR) AS hour,
       f.log_id, f.user_id, f.is_matched, f.strategy_price, f.deal_price, b.has_impression, b.action_type, b.pay_price
FROM byact b JOIN facts f USING (log_id)
