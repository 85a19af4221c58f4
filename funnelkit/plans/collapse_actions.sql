-- One row per referred request: stage flags and the latest download's price.
-- DuckDB dialect over views named after the tables; report time zone UTC+8.
WITH act AS (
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
           row_number() OVER (PARTITION BY refer_log_id
                              ORDER BY log_ts DESC NULLS LAST, coalesce(pay_price, 0) DESC) AS rn
    FROM ad_actions WHERE action_type = 3 AND refer_log_id IS NOT NULL) WHERE rn = 1
)
SELECT act.log_id AS refer_log_id, click, home, download, install, CAST(coalesce(dl.pay, 0) AS BIGINT) AS pay_amount
FROM act LEFT JOIN dl USING (log_id)
