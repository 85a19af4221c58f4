-- Impression and action rows naming the request they refer to.
-- DuckDB dialect over views named after the tables; report time zone UTC+8.
SELECT 'impression' AS kind, * FROM ad_impressions WHERE length(refer_log_id) > 0
UNION ALL
SELECT 'action' AS kind, * FROM ad_actions WHERE length(refer_log_id) > 0
