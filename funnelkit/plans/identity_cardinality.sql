-- Distinct member pairs, phones and emails, and distinct payment field-4 values.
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
)
SELECT (SELECT count(*) FROM (SELECT DISTINCT m_phone, m_email FROM mem)) AS member_pairs,
       (SELECT count(DISTINCT m_phone) FROM mem) AS member_phones,
       (SELECT count(DISTINCT m_email) FROM mem) AS member_emails,
       (SELECT count(DISTINCT f[5]) FROM pay) AS payer_field4
