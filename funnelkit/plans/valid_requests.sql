-- Request rows passing the log validator.
-- DuckDB dialect over views named after the tables; report time zone UTC+8.
SELECT * FROM ad_requests
WHERE log_type IN (1, 2, 3) AND log_id IS NOT NULL AND length(log_id) > 0 AND ad_pos_id >= 0 AND app_id >= 0
