-- Daily funnel reports, stated directly: nine GROUP BYs with COUNT(DISTINCT) over one row per request.
-- DuckDB dialect; the three logs are views named ad_requests, ad_impressions and ad_actions; time zone UTC+8.
WITH req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY
      log_ts ASC NULLS LAST, batch_id ASC NULLS FIRST, refer_log_id ASC NULLS FIRST, ad_source_id ASC NULLS FIRST,
      match_order ASC NULLS FIRST, app_id ASC NULLS FIRST, source_product_id ASC NULLS FIRST, source_app_id ASC
      NULLS FIRST, creative_click_url ASC NULLS FIRST, campaign_id ASC NULLS FIRST, strategy_id ASC NULLS FIRST,
      creative_id ASC NULLS FIRST, media_id ASC NULLS FIRST, ad_pos_id ASC NULLS FIRST, strategy_price ASC NULLS
      FIRST, deal_price ASC NULLS FIRST, pay_price ASC NULLS FIRST, encode_adsource ASC NULLS FIRST, decode_adsource
      ASC NULLS FIRST, log_type ASC NULLS FIRST, match_type ASC NULLS FIRST, is_matched ASC NULLS FIRST,
      is_impression ASC NULLS FIRST, is_click ASC NULLS FIRST, action_type ASC NULLS FIRST, is_home ASC NULLS FIRST,
      is_download ASC NULLS FIRST, is_install ASC NULLS FIRST, log_date ASC NULLS FIRST, log_time ASC NULLS FIRST,
      user_ip ASC NULLS FIRST, country ASC NULLS FIRST, province ASC NULLS FIRST, city ASC NULLS FIRST, user_id ASC
      NULLS FIRST, user_phone ASC NULLS FIRST, user_agent ASC NULLS FIRST, user_os ASC NULLS FIRST,
      user_device_brand ASC NULLS FIRST, user_device_model ASC NULLS FIRST, user_language ASC NULLS FIRST,
      user_display_size ASC NULLS FIRST, user_network ASC NULLS FIRST, device_apps ASC NULLS FIRST, search_keywords
      ASC NULLS FIRST, cheat_type ASC NULLS FIRST) AS rn
    FROM ad_requests WHERE log_id IS NOT NULL) WHERE rn = 1
),
facts AS (
  SELECT log_id,
         strftime(epoch_ms(log_ts) + INTERVAL 8 HOUR, '%Y-%m-%d') AS report_date,
         strftime(epoch_ms(log_ts) + INTERVAL 8 HOUR, '%H') AS hour,
         campaign_id, strategy_id, creative_id, ad_source_id, media_id, ad_pos_id, country, province, city,
         coalesce(user_id, 'null') AS uid, CASE WHEN is_matched = 1 THEN 1 ELSE 0 END AS matched,
         strategy_price, deal_price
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
           row_number() OVER (PARTITION BY refer_log_id ORDER BY log_ts DESC NULLS LAST, coalesce(pay_price, 0) DESC) AS rn
    FROM ad_actions WHERE action_type = 3 AND refer_log_id IS NOT NULL) WHERE rn = 1
),
wide AS (
  SELECT f.*, CASE WHEN imp.log_id IS NULL THEN 0 ELSE 1 END AS impression,
         coalesce(act.click, 0) AS click, coalesce(act.home, 0) AS home, coalesce(act.download, 0) AS download,
         coalesce(act.install, 0) AS install, coalesce(dl.pay, 0) AS pay_amount
  FROM facts f LEFT JOIN imp USING (log_id) LEFT JOIN act USING (log_id) LEFT JOIN dl USING (log_id)
)
SELECT 'campaign' AS report, report_date, campaign_id, strategy_id, creative_id, ad_source_id, CAST(NULL AS BIGINT) AS media_id, CAST(NULL AS
       BIGINT) AS ad_pos_id, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS province, CAST(NULL AS
       VARCHAR) AS city, CAST(NULL AS VARCHAR) AS hour,
       count(*) AS requests, count(DISTINCT uid) AS request_users,
       CAST(sum(matched) AS BIGINT) AS matches, count(DISTINCT CASE WHEN matched = 1 THEN uid END) AS match_users,
       CAST(sum(coalesce(strategy_price, 0)) AS BIGINT) AS bid_amount,
       CAST(sum(coalesce(deal_price, 0)) AS BIGINT) AS deal_amount,
       CAST(sum(impression) AS BIGINT) AS impressions, count(DISTINCT CASE WHEN impression = 1 THEN uid END) AS impression_users,
       CAST(sum(click) AS BIGINT) AS clicks, count(DISTINCT CASE WHEN click = 1 THEN uid END) AS click_users,
       CAST(sum(home) AS BIGINT) AS home_visits, count(DISTINCT CASE WHEN home = 1 THEN uid END) AS home_users,
       CAST(sum(download) AS BIGINT) AS downloads, count(DISTINCT CASE WHEN download = 1 THEN uid END) AS download_users,
       CAST(sum(pay_amount) AS BIGINT) AS pay_amount,
       CAST(sum(install) AS BIGINT) AS installs, count(DISTINCT CASE WHEN install = 1 THEN uid END) AS install_users
FROM wide GROUP BY report_date, campaign_id, strategy_id, creative_id, ad_source_id
UNION ALL
SELECT 'campaign_segment' AS report, report_date, campaign_id, strategy_id, creative_id, ad_source_id, CAST(NULL AS BIGINT) AS media_id, CAST(NULL AS
       BIGINT) AS ad_pos_id, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS province, CAST(NULL AS
       VARCHAR) AS city, hour,
       count(*) AS requests, count(DISTINCT uid) AS request_users,
       CAST(sum(matched) AS BIGINT) AS matches, count(DISTINCT CASE WHEN matched = 1 THEN uid END) AS match_users,
       CAST(sum(coalesce(strategy_price, 0)) AS BIGINT) AS bid_amount,
       CAST(sum(coalesce(deal_price, 0)) AS BIGINT) AS deal_amount,
       CAST(sum(impression) AS BIGINT) AS impressions, count(DISTINCT CASE WHEN impression = 1 THEN uid END) AS impression_users,
       CAST(sum(click) AS BIGINT) AS clicks, count(DISTINCT CASE WHEN click = 1 THEN uid END) AS click_users,
       CAST(sum(home) AS BIGINT) AS home_visits, count(DISTINCT CASE WHEN home = 1 THEN uid END) AS home_users,
       CAST(sum(download) AS BIGINT) AS downloads, count(DISTINCT CASE WHEN download = 1 THEN uid END) AS download_users,
       CAST(sum(pay_amount) AS BIGINT) AS pay_amount,
       CAST(sum(install) AS BIGINT) AS installs, count(DISTINCT CASE WHEN install = 1 THEN uid END) AS install_users
FROM wide GROUP BY report_date, campaign_id, strategy_id, creative_id, ad_source_id, hour
UNION ALL
SELECT 'campaign_zone' AS report, report_date, campaign_id, strategy_id, creative_id, ad_source_id, CAST(NULL AS BIGINT) AS media_id, CAST(NULL AS
       BIGINT) AS ad_pos_id, country, province, city, CAST(NULL AS VARCHAR) AS hour,
       count(*) AS requests, count(DISTINCT uid) AS request_users,
       CAST(sum(matched) AS BIGINT) AS matches, count(DISTINCT CASE WHEN matched = 1 THEN uid END) AS match_users,
       CAST(sum(coalesce(strategy_price, 0)) AS BIGINT) AS bid_amount,
       CAST(sum(coalesce(deal_price, 0)) AS BIGINT) AS deal_amount,
       CAST(sum(impression) AS BIGINT) AS impressions, count(DISTINCT CASE WHEN impression = 1 THEN uid END) AS impression_users,
       CAST(sum(click) AS BIGINT) AS clicks, count(DISTINCT CASE WHEN click = 1 THEN uid END) AS click_users,
       CAST(sum(home) AS BIGINT) AS home_visits, count(DISTINCT CASE WHEN home = 1 THEN uid END) AS home_users,
       CAST(sum(download) AS BIGINT) AS downloads, count(DISTINCT CASE WHEN download = 1 THEN uid END) AS download_users,
       CAST(sum(pay_amount) AS BIGINT) AS pay_amount,
       CAST(sum(install) AS BIGINT) AS installs, count(DISTINCT CASE WHEN install = 1 THEN uid END) AS install_users
FROM wide GROUP BY report_date, campaign_id, strategy_id, creative_id, ad_source_id, country, province, city
UNION ALL
SELECT 'media' AS report, report_date, campaign_id, strategy_id, creative_id, ad_source_id, media_id, ad_pos_id, CAST(NULL AS VARCHAR) AS
       country, CAST(NULL AS VARCHAR) AS province, CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS hour,
       count(*) AS requests, count(DISTINCT uid) AS request_users,
       CAST(sum(matched) AS BIGINT) AS matches, count(DISTINCT CASE WHEN matched = 1 THEN uid END) AS match_users,
       CAST(sum(coalesce(strategy_price, 0)) AS BIGINT) AS bid_amount,
       CAST(sum(coalesce(deal_price, 0)) AS BIGINT) AS deal_amount,
       CAST(sum(impression) AS BIGINT) AS impressions, count(DISTINCT CASE WHEN impression = 1 THEN uid END) AS impression_users,
       CAST(sum(click) AS BIGINT) AS clicks, count(DISTINCT CASE WHEN click = 1 THEN uid END) AS click_users,
       CAST(sum(home) AS BIGINT) AS home_visits, count(DISTINCT CASE WHEN home = 1 THEN uid END) AS home_users,
       CAST(sum(download) AS BIGINT) AS downloads, count(DISTINCT CASE WHEN download = 1 THEN uid END) AS download_users,
       CAST(sum(pay_amount) AS BIGINT) AS pay_amount,
       CAST(sum(install) AS BIGINT) AS installs, count(DISTINCT CASE WHEN install = 1 THEN uid END) AS install_users
FROM wide GROUP BY report_date, campaign_id, strategy_id, creative_id, ad_source_id, media_id, ad_pos_id
UNION ALL
SELECT 'media_segment' AS report, report_date, campaign_id, strategy_id, creative_id, ad_source_id, media_id, ad_pos_id, CAST(NULL AS VARCHAR) AS
       country, CAST(NULL AS VARCHAR) AS province, CAST(NULL AS VARCHAR) AS city, hour,
       count(*) AS requests, count(DISTINCT uid) AS request_users,
       CAST(sum(matched) AS BIGINT) AS matches, count(DISTINCT CASE WHEN matched = 1 THEN uid END) AS match_users,
       CAST(sum(coalesce(strategy_price, 0)) AS BIGINT) AS bid_amount,
       CAST(sum(coalesce(deal_price, 0)) AS BIGINT) AS deal_amount,
       CAST(sum(impression) AS BIGINT) AS impressions, count(DISTINCT CASE WHEN impression = 1 THEN uid END) AS impression_users,
       CAST(sum(click) AS BIGINT) AS clicks, count(DISTINCT CASE WHEN click = 1 THEN uid END) AS click_users,
       CAST(sum(home) AS BIGINT) AS home_visits, count(DISTINCT CASE WHEN home = 1 THEN uid END) AS home_users,
       CAST(sum(download) AS BIGINT) AS downloads, count(DISTINCT CASE WHEN download = 1 THEN uid END) AS download_users,
       CAST(sum(pay_amount) AS BIGINT) AS pay_amount,
       CAST(sum(install) AS BIGINT) AS installs, count(DISTINCT CASE WHEN install = 1 THEN uid END) AS install_users
FROM wide GROUP BY report_date, campaign_id, strategy_id, creative_id, ad_source_id, media_id, ad_pos_id, hour
UNION ALL
SELECT 'media_zone' AS report, report_date, campaign_id, strategy_id, creative_id, ad_source_id, media_id, ad_pos_id, country, province, city,
       CAST(NULL AS VARCHAR) AS hour,
       count(*) AS requests, count(DISTINCT uid) AS request_users,
       CAST(sum(matched) AS BIGINT) AS matches, count(DISTINCT CASE WHEN matched = 1 THEN uid END) AS match_users,
       CAST(sum(coalesce(strategy_price, 0)) AS BIGINT) AS bid_amount,
       CAST(sum(coalesce(deal_price, 0)) AS BIGINT) AS deal_amount,
       CAST(sum(impression) AS BIGINT) AS impressions, count(DISTINCT CASE WHEN impression = 1 THEN uid END) AS impression_users,
       CAST(sum(click) AS BIGINT) AS clicks, count(DISTINCT CASE WHEN click = 1 THEN uid END) AS click_users,
       CAST(sum(home) AS BIGINT) AS home_visits, count(DISTINCT CASE WHEN home = 1 THEN uid END) AS home_users,
       CAST(sum(download) AS BIGINT) AS downloads, count(DISTINCT CASE WHEN download = 1 THEN uid END) AS download_users,
       CAST(sum(pay_amount) AS BIGINT) AS pay_amount,
       CAST(sum(install) AS BIGINT) AS installs, count(DISTINCT CASE WHEN install = 1 THEN uid END) AS install_users
FROM wide GROUP BY report_date, campaign_id, strategy_id, creative_id, ad_source_id, media_id, ad_pos_id, country, province, city
UNION ALL
SELECT 'independent' AS report, report_date, CAST(NULL AS BIGINT) AS campaign_id, CAST(NULL AS BIGINT) AS strategy_id, CAST(NULL AS BIGINT) AS
       creative_id, CAST(NULL AS VARCHAR) AS ad_source_id, CAST(NULL AS BIGINT) AS media_id, CAST(NULL AS BIGINT) AS
       ad_pos_id, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS province, CAST(NULL AS VARCHAR) AS
       city, CAST(NULL AS VARCHAR) AS hour,
       count(*) AS requests, count(DISTINCT uid) AS request_users,
       CAST(sum(matched) AS BIGINT) AS matches, count(DISTINCT CASE WHEN matched = 1 THEN uid END) AS match_users,
       CAST(sum(coalesce(strategy_price, 0)) AS BIGINT) AS bid_amount,
       CAST(sum(coalesce(deal_price, 0)) AS BIGINT) AS deal_amount,
       CAST(sum(impression) AS BIGINT) AS impressions, count(DISTINCT CASE WHEN impression = 1 THEN uid END) AS impression_users,
       CAST(sum(click) AS BIGINT) AS clicks, count(DISTINCT CASE WHEN click = 1 THEN uid END) AS click_users,
       CAST(sum(home) AS BIGINT) AS home_visits, count(DISTINCT CASE WHEN home = 1 THEN uid END) AS home_users,
       CAST(sum(download) AS BIGINT) AS downloads, count(DISTINCT CASE WHEN download = 1 THEN uid END) AS download_users,
       CAST(sum(pay_amount) AS BIGINT) AS pay_amount,
       CAST(sum(install) AS BIGINT) AS installs, count(DISTINCT CASE WHEN install = 1 THEN uid END) AS install_users
FROM wide GROUP BY report_date
UNION ALL
SELECT 'independent_segment' AS report, report_date, CAST(NULL AS BIGINT) AS campaign_id, CAST(NULL AS BIGINT) AS strategy_id, CAST(NULL AS BIGINT) AS
       creative_id, CAST(NULL AS VARCHAR) AS ad_source_id, CAST(NULL AS BIGINT) AS media_id, CAST(NULL AS BIGINT) AS
       ad_pos_id, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS province, CAST(NULL AS VARCHAR) AS
       city, hour,
       count(*) AS requests, count(DISTINCT uid) AS request_users,
       CAST(sum(matched) AS BIGINT) AS matches, count(DISTINCT CASE WHEN matched = 1 THEN uid END) AS match_users,
       CAST(sum(coalesce(strategy_price, 0)) AS BIGINT) AS bid_amount,
       CAST(sum(coalesce(deal_price, 0)) AS BIGINT) AS deal_amount,
       CAST(sum(impression) AS BIGINT) AS impressions, count(DISTINCT CASE WHEN impression = 1 THEN uid END) AS impression_users,
       CAST(sum(click) AS BIGINT) AS clicks, count(DISTINCT CASE WHEN click = 1 THEN uid END) AS click_users,
       CAST(sum(home) AS BIGINT) AS home_visits, count(DISTINCT CASE WHEN home = 1 THEN uid END) AS home_users,
       CAST(sum(download) AS BIGINT) AS downloads, count(DISTINCT CASE WHEN download = 1 THEN uid END) AS download_users,
       CAST(sum(pay_amount) AS BIGINT) AS pay_amount,
       CAST(sum(install) AS BIGINT) AS installs, count(DISTINCT CASE WHEN install = 1 THEN uid END) AS install_users
FROM wide GROUP BY report_date, hour
UNION ALL
SELECT 'independent_zone' AS report, report_date, CAST(NULL AS BIGINT) AS campaign_id, CAST(NULL AS BIGINT) AS strategy_id, CAST(NULL AS BIGINT) AS
       creative_id, CAST(NULL AS VARCHAR) AS ad_source_id, CAST(NULL AS BIGINT) AS media_id, CAST(NULL AS BIGINT) AS
       ad_pos_id, country, province, city, CAST(NULL AS VARCHAR) AS hour,
       count(*) AS requests, count(DISTINCT uid) AS request_users,
       CAST(sum(matched) AS BIGINT) AS matches, count(DISTINCT CASE WHEN matched = 1 THEN uid END) AS match_users,
       CAST(sum(coalesce(strategy_price, 0)) AS BIGINT) AS bid_amount,
       CAST(sum(coalesce(deal_price, 0)) AS BIGINT) AS deal_amount,
       CAST(sum(impression) AS BIGINT) AS impressions, count(DISTINCT CASE WHEN impression = 1 THEN uid END) AS impression_users,
       CAST(sum(click) AS BIGINT) AS clicks, count(DISTINCT CASE WHEN click = 1 THEN uid END) AS click_users,
       CAST(sum(home) AS BIGINT) AS home_visits, count(DISTINCT CASE WHEN home = 1 THEN uid END) AS home_users,
       CAST(sum(download) AS BIGINT) AS downloads, count(DISTINCT CASE WHEN download = 1 THEN uid END) AS download_users,
       CAST(sum(pay_amount) AS BIGINT) AS pay_amount,
       CAST(sum(install) AS BIGINT) AS installs, count(DISTINCT CASE WHEN install = 1 THEN uid END) AS install_users
FROM wide GROUP BY report_date, country, province, city
