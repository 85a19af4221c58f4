-- Cost and downloads of an app's ads per day next to what users paid in the app.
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
ads AS (
  SELECT strftime(epoch_ms(log_ts) + INTERVAL 8 HOUR, '%Y%m%d') AS day, CAST(app_id AS VARCHAR) AS app_id,
         CAST(sum(coalesce(deal_price, 0)) AS BIGINT) AS deal_amount,
         count(*) FILTER (log_id IN (SELECT refer_log_id FROM ad_actions WHERE action_type = 3 AND refer_log_id IS NOT NULL)) AS downloads
  FROM req WHERE log_ts IS NOT NULL AND app_id IS NOT NULL GROUP BY ALL
),
fields AS (SELECT pay_day, string_split(line, chr(9)) AS f FROM (SELECT DISTINCT pay_day, line FROM payment_lines)),
paid AS (
  SELECT pay_day AS day, f[2] AS app_id, count(*) AS payments, CAST(sum(CAST(f[6] AS DECIMAL(18, 4)) * 10000) AS BIGINT) AS revenue
  FROM fields WHERE f[2] <> '' AND f[8] = 'SUCCESS' AND regexp_full_match(f[6], '[0-9]{1,12}([.][0-9]{1,4})?') GROUP BY ALL
)
SELECT day, app_id, coalesce(deal_amount, 0) AS deal_amount, coalesce(downloads, 0) AS downloads, coalesce(payments, 0) AS payments,
       coalesce(revenue, 0) AS revenue, CASE WHEN deal_amount > 0 THEN coalesce(revenue, 0) / deal_amount END AS return_ratio
FROM ads FULL JOIN paid USING (day, app_id)
