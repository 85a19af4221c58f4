-- Log rows failing validation with the first failed rule; impressions and actions also need a referral.
-- DuckDB dialect over views named after the tables.
SELECT * FROM (
  SELECT 'request' AS kind, CASE WHEN log_type IS NULL OR log_type NOT IN (1, 2, 3) THEN 'log_type'
            WHEN log_id IS NULL OR log_id = '' THEN 'log_id'
            WHEN ad_pos_id IS NULL OR ad_pos_id < 0 THEN 'ad_pos_id'
            WHEN app_id IS NULL OR app_id < 0 THEN 'app_id' END AS reason, *
  FROM ad_requests
  UNION ALL
  SELECT 'impression' AS kind, CASE WHEN log_type IS NULL OR log_type NOT IN (1, 2, 3) THEN 'log_type'
            WHEN log_id IS NULL OR log_id = '' THEN 'log_id'
            WHEN ad_pos_id IS NULL OR ad_pos_id < 0 THEN 'ad_pos_id'
            WHEN app_id IS NULL OR app_id < 0 THEN 'app_id'
            WHEN refer_log_id IS NULL OR refer_log_id = '' THEN 'refer_log_id' END AS reason, *
  FROM ad_impressions
  UNION ALL
  SELECT 'action' AS kind, CASE WHEN log_type IS NULL OR log_type NOT IN (1, 2, 3) THEN 'log_type'
            WHEN log_id IS NULL OR log_id = '' THEN 'log_id'
            WHEN ad_pos_id IS NULL OR ad_pos_id < 0 THEN 'ad_pos_id'
            WHEN app_id IS NULL OR app_id < 0 THEN 'app_id'
            WHEN refer_log_id IS NULL OR refer_log_id = '' THEN 'refer_log_id' END AS reason, *
  FROM ad_actions
) WHERE reason IS NOT NULL
