-- Payment lines as positional columns, trailing empty fields kept.
-- DuckDB dialect over views named after the tables; lists are 1-based.
SELECT pay_day, path, f[1] AS order_no, f[2] AS app_id, f[3] AS channel, f[4] AS phone, f[5] AS email, f[6] AS amount,
       f[7] AS pay_time, f[8] AS status, CAST(len(f) AS INTEGER) AS n_fields
FROM (SELECT pay_day, path, string_split(line, chr(9)) AS f FROM payment_lines)
