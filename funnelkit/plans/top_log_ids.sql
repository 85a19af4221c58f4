-- The three largest (log id, app id) request tuples, nulls lowest.
-- DuckDB dialect over views named after the tables.
SELECT log_id, app_id FROM ad_requests ORDER BY log_id DESC NULLS LAST, app_id DESC NULLS LAST LIMIT 3
