-- Impressions and actions linked to the request they refer to, at most 24 hours after it.
-- DuckDB dialect over views named after the tables.
WITH events AS (
  SELECT refer_log_id, log_ts, 'impression' AS stage, 0 AS pay_amount FROM ad_impressions
  UNION ALL
  SELECT refer_log_id, log_ts, ['click', 'home', 'download', 'install'][action_type],
         CASE WHEN action_type = 3 THEN coalesce(pay_price, 0) ELSE 0 END
  FROM ad_actions WHERE action_type BETWEEN 1 AND 4
)
SELECT DISTINCT r.log_id, r.campaign_id, r.media_id, e.stage, CAST(e.pay_amount AS BIGINT) AS pay_amount
FROM ad_requests r JOIN events e ON e.refer_log_id = r.log_id AND r.log_id <> ''
  AND e.log_ts - r.log_ts BETWEEN 0 AND 24 * 3600 * 1000
