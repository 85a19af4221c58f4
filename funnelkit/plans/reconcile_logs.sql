-- Request ids against impression referrals.
-- DuckDB dialect over views named after the tables.
WITH a AS (SELECT DISTINCT log_id AS k FROM ad_requests WHERE log_id IS NOT NULL),
b AS (SELECT DISTINCT refer_log_id AS k FROM ad_impressions WHERE length(refer_log_id) > 0)
SELECT (SELECT count(*) FROM a WHERE k IN (SELECT k FROM b)) AS in_both,
       (SELECT count(*) FROM a WHERE k NOT IN (SELECT k FROM b)) AS requests_only,
       (SELECT count(*) FROM b WHERE k NOT IN (SELECT k FROM a)) AS impressions_only
