-- Downloads shared equally among the ads of the same app that the user saw in the 72 hours before.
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
ok AS (SELECT log_id, user_id, app_id, campaign_id, media_id, log_ts FROM req WHERE user_id <> '' AND app_id IS NOT NULL AND log_ts IS NOT NULL),
contact AS (SELECT * FROM ok WHERE log_id IN (SELECT refer_log_id FROM ad_impressions WHERE refer_log_id IS NOT NULL)),
download AS (SELECT ok.* EXCLUDE (log_ts), a.ts FROM ok JOIN (
  SELECT refer_log_id, min(log_ts) AS ts FROM ad_actions WHERE action_type = 3 AND log_ts IS NOT NULL GROUP BY 1) a ON a.refer_log_id = ok.log_id),
pair AS (SELECT d.log_id, c.campaign_id, c.media_id, 1 / count(*) OVER (PARTITION BY d.log_id) AS share,
         d.campaign_id IS NOT DISTINCT FROM c.campaign_id AND d.media_id IS NOT DISTINCT FROM c.media_id AS own
         FROM download d JOIN contact c ON c.user_id = d.user_id AND c.app_id = d.app_id AND d.ts - c.log_ts BETWEEN 0 AND 72 * 3600000)
SELECT campaign_id, media_id, count(DISTINCT log_id) AS assisted_downloads, count(DISTINCT log_id) FILTER (own) AS own_downloads, sum(share) AS credit
FROM pair GROUP BY campaign_id, media_id
