-- Row counts of each log before and after dedup, and unknown action types.
-- DuckDB dialect over views named after the tables.
SELECT 'request' AS kind, count(*) AS rows, count(DISTINCT log_id) AS distinct_ids,
       count(*) FILTER (WHERE log_id IS NULL) AS null_ids, CAST(0 AS BIGINT) AS unknown_types FROM ad_requests
UNION ALL
SELECT 'impression', count(*), count(DISTINCT log_id), count(*) FILTER (WHERE log_id IS NULL), 0 FROM ad_impressions
UNION ALL
SELECT 'action', count(*), count(DISTINCT log_id), count(*) FILTER (WHERE log_id IS NULL),
       count(*) FILTER (WHERE action_type IS NULL OR action_type NOT IN (1, 2, 3, 4)) FROM ad_actions
