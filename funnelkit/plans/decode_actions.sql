-- Action rows decoded to stage flags and the download's pay price.
-- DuckDB dialect over views named after the tables; report time zone UTC+8.
SELECT log_id, refer_log_id, action_type,
       CASE WHEN action_type = 1 THEN 1 ELSE 0 END AS click, CASE WHEN action_type = 2 THEN 1 ELSE 0 END AS home,
       CASE WHEN action_type = 3 THEN 1 ELSE 0 END AS download, CASE WHEN action_type = 4 THEN 1 ELSE 0 END AS install,
       CAST(CASE WHEN action_type = 3 THEN coalesce(pay_price, 0) ELSE 0 END AS BIGINT) AS pay
FROM ad_actions
