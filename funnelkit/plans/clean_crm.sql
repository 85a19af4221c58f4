-- CRM lines with quotes removed whose field 1 has eleven characters.
-- DuckDB dialect over views named after the tables; lists are 1-based.
SELECT path, replace(line, '"', '') AS line FROM crm_lines
WHERE length(string_split(replace(line, '"', ''), chr(9))[2]) = 11
