-- Payments with the normalized phone and the email replaced by SHA-256 hex.
-- DuckDB dialect over views named after the tables; lists are 1-based.
WITH pay AS (
  SELECT pay_day, path, f FROM (SELECT pay_day, path, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM payment_lines)
  WHERE len(f) >= 5
),
payers AS (
  SELECT pay_day, f[1] AS order_no,
         sha256(CASE WHEN length(f[4]) > 11 THEN substr(f[4], 3) ELSE f[4] END) AS phone_hash, sha256(f[5]) AS email_hash
  FROM pay
)
SELECT pay_day, order_no, phone_hash, email_hash FROM payers
