-- The wide table: one row per distinct request with impression and collapsed action flags.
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
imp AS (SELECT DISTINCT refer_log_id AS log_id FROM ad_impressions WHERE refer_log_id IS NOT NULL),
act AS (
  SELECT refer_log_id AS log_id,
         max(CASE WHEN action_type = 1 THEN 1 ELSE 0 END) AS click,
         max(CASE WHEN action_type = 2 THEN 1 ELSE 0 END) AS home,
         max(CASE WHEN action_type = 3 THEN 1 ELSE 0 END) AS download,
         max(CASE WHEN action_type = 4 THEN 1 ELSE 0 END) AS install
  FROM ad_actions WHERE refer_log_id IS NOT NULL GROUP BY refer_log_id
),
dl AS (
  SELECT log_id, pay FROM (
    SELECT refer_log_id AS log_id, coalesce(pay_price, 0) AS pay,
           row_number() OVER (PARTITION BY refer_log_id
                              ORDER BY log_ts DESC NULLS LAST, coalesce(pay_price, 0) DESC) AS rn
    FROM ad_actions WHERE action_type = 3 AND refer_log_id IS NOT NULL) WHERE rn = 1
),
wide AS (
  SELECT f.*, CASE WHEN imp.log_id IS NULL THEN 0 ELSE 1 END AS impression,
         coalesce(act.click, 0) AS click, coalesce(act.home, 0) AS home, coalesce(act.download, 0) AS download,
         coalesce(act.install, 0) AS install, CAST(coalesce(dl.pay, 0) AS BIGINT) AS pay_amount,
         CASE WHEN act.log_id IS NULL THEN 0 ELSE 1 END AS has_action
  FROM facts f LEFT JOIN imp USING (log_id) LEFT JOIN act USING (log_id) LEFT JOIN dl USING (log_id)
)
SELECT log_id, report_date, hour, campaign_id, strategy_id, creative_id, ad_source_id, media_id, ad_pos_id,
       country, province, city, uid AS "user", matched, strategy_price, deal_price, impression, click, home,
       download, pay_amount, install
FROM wide
