-- Sizes of the CRM phone set, the payer phone set and their intersection.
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
a AS (SELECT DISTINCT f[2] AS k FROM (SELECT string_split(replace(line, '"', ''), chr(9)) AS f FROM crm_lines) WHERE len(f) >= 2),
b AS (SELECT DISTINCT CASE WHEN length(f[4]) > 11 THEN substr(f[4], 3) ELSE f[4] END AS k FROM pay)
SELECT (SELECT count(*) FROM a) AS a_keys, (SELECT count(*) FROM b) AS b_keys,
       (SELECT count(*) FROM a WHERE k IN (SELECT k FROM b)) AS overlap
