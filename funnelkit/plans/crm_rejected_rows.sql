-- CRM and tag lines failing validation, with the reason.
-- DuckDB dialect over views named after the tables; lists are 1-based.
WITH crm AS (SELECT path, line, string_split(replace(line, '"', ''), chr(9)) AS f FROM crm_lines),
tag AS (SELECT path, line, string_split(line, chr(9)) AS f FROM tag_lines)
SELECT 'crm' AS source, path, line, CASE WHEN len(f) <> 49 THEN 'field_count' ELSE 'key_length' END AS reason
FROM crm WHERE len(f) <> 49 OR length(f[2]) <> 11
UNION ALL
SELECT 'tag', path, line, CASE WHEN len(f) <> 223 THEN 'field_count' ELSE 'key_length' END
FROM tag WHERE len(f) <> 223 OR length(f[222]) <> 11
