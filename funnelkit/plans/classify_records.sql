-- Class of each report message: 3 fields report_ab, 4 fields starting with '1' report_bc, else report_error.
-- DuckDB dialect over views named after the tables.
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'report_error'
            WHEN len(string_split(decode(value), ',')) = 3 THEN 'report_ab'
            WHEN len(string_split(decode(value), ',')) = 4 AND string_split(decode(value), ',')[1] = '1' THEN 'report_bc'
            ELSE 'report_error' END AS record_class
FROM feed_messages WHERE topic = 'report'
