-- Customers and payers per tag value, and how much more often they pay than all customers do.
-- DuckDB dialect over views named after the tables; lists are 1-based.
WITH tag AS (SELECT f[222] AS phone, min(line) AS line FROM (SELECT line, string_split(line, chr(9)) AS f FROM tag_lines)
             WHERE len(f) = 223 AND length(f[222]) = 11 GROUP BY 1),
crm AS (SELECT f[2] AS phone FROM (SELECT string_split(replace(line, '"', ''), chr(9)) AS f FROM crm_lines) WHERE len(f) = 49),
paid AS (SELECT CASE WHEN length(f[4]) > 11 THEN substr(f[4], 3) ELSE f[4] END AS phone
         FROM (SELECT string_split(line, chr(9)) AS f FROM payment_lines) WHERE f[8] = 'SUCCESS'),
customer AS (SELECT string_split(line, chr(9)) AS t, phone IN (SELECT phone FROM paid WHERE phone IS NOT NULL) AS pays
             FROM tag WHERE phone IN (SELECT phone FROM crm))
SELECT CAST(i AS INTEGER) AS tag, t[i + 1] AS value, count(*) AS customers, count(*) FILTER (pays) AS payers,
       count(*) FILTER (pays) / count(*) / (SELECT nullif(count(*) FILTER (pays), 0) / count(*) FROM customer) AS lift
FROM customer, range(1, 221) AS n(i) GROUP BY 1, 2
