-- Per day: summed per-file distinct keys, distinct keys, and their difference.
-- DuckDB dialect over views named after the tables; lists are 1-based.
WITH pay AS (
  SELECT pay_day, path, f FROM (SELECT pay_day, path, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM payment_lines)
  WHERE len(f) >= 5
),
payers AS (
  SELECT pay_day, f[1] AS order_no,
         sha256(CASE WHEN length(f[4]) > 11 THEN substr(f[4], 3) ELSE f[4] END) AS phone_hash, sha256(f[5]) AS email_hash
  FROM pay
),
k AS (SELECT pay_day, path, concat_ws(',', f[1], f[2], f[3], f[5]) AS key FROM pay),
per_file AS (SELECT pay_day, path, count(DISTINCT key) AS n FROM k GROUP BY pay_day, path),
per_day AS (SELECT pay_day, count(DISTINCT key) AS n FROM k GROUP BY pay_day)
SELECT d.pay_day, CAST(sum(pf.n) AS BIGINT) AS per_file_keys, d.n AS distinct_keys, CAST(sum(pf.n) - d.n AS BIGINT) AS cross_file_repeats
FROM per_day d JOIN per_file pf USING (pay_day) GROUP BY d.pay_day, d.n
