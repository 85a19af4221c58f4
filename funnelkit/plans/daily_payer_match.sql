-- Per payment day: distinct payers and member matches.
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
mem AS (
  SELECT f[1] AS m_phone, f[2] AS m_email
  FROM (SELECT string_split(replace(line, '"', ''), chr(9)) AS f FROM member_lines) WHERE len(f) >= 2
),
flags AS (
  SELECT p.*, (phone_hash, email_hash) IN (SELECT (m_phone, m_email) FROM mem) AS ex,
         phone_hash IN (SELECT m_phone FROM mem) AS ph, email_hash IN (SELECT m_email FROM mem) AS em
  FROM (SELECT DISTINCT pay_day, phone_hash, email_hash FROM payers) p
)
SELECT pay_day, count(*) AS payers, count(*) FILTER (WHERE ex) AS exact_matches,
       count(*) FILTER (WHERE NOT ex AND ph) AS phone_matches, count(*) FILTER (WHERE NOT ex AND em) AS email_matches,
       count(*) FILTER (WHERE ex) + count(*) FILTER (WHERE NOT ex AND ph) + count(*) FILTER (WHERE NOT ex AND em) AS total_matches,
       count(*) FILTER (WHERE ex OR ph OR em) AS matched_payers
FROM flags GROUP BY pay_day
