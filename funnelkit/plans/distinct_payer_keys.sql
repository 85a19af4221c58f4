-- Distinct order, app and channel keys over all payment files.
-- DuckDB dialect over views named after the tables; lists are 1-based.
SELECT DISTINCT concat_ws(',', f[1], f[2], f[3]) AS key
FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM payment_lines) WHERE len(f) >= 3
