-- Joined records whose fields 41 or 50 contain one of the two most common CRM cities (field 17).
-- DuckDB dialect over views named after the tables; lists are 1-based.
WITH crm AS (SELECT path, line, string_split(replace(line, '"', ''), chr(9)) AS f FROM crm_lines),
tag AS (SELECT path, line, string_split(line, chr(9)) AS f FROM tag_lines),
c1 AS (SELECT f[2] AS phone, min(array_to_string(f, chr(9))) AS line FROM crm
       WHERE len(f) = 49 AND length(f[2]) = 11 GROUP BY f[2]),
t1 AS (SELECT f[222] AS phone, min(line) AS line FROM tag WHERE len(f) = 223 AND length(f[222]) = 11 GROUP BY f[222]),
j AS (
  SELECT c1.phone, string_split(c1.line, chr(9)) AS c, string_split(t1.line, chr(9)) AS t
  FROM c1 JOIN t1 USING (phone)
),
joined AS (
  SELECT phone, array_to_string(list_concat(list_concat(list_concat(list_concat(c[1:6], t[1:9]), c[7:49]), t[10:221]), t[223:223]), chr(9)) AS line
  FROM j
),
parts AS (SELECT phone, line, string_split(line, chr(9)) AS p FROM joined),
terms AS (SELECT p[18] AS term FROM parts WHERE length(p[18]) > 0 GROUP BY p[18] ORDER BY count(*) DESC, p[18] LIMIT 2)
SELECT phone, line FROM parts
WHERE EXISTS (SELECT 1 FROM terms WHERE contains(coalesce(p[42], ''), term) OR contains(coalesce(p[51], ''), term))
