-- Request log ids on two or more rows.
-- DuckDB dialect over views named after the tables.
SELECT log_id, count(*) AS copies FROM ad_requests WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1
