-- Total pieces of the words topic split on every single space.
-- DuckDB dialect over views named after the tables; lists are 1-based.
SELECT CAST(coalesce(sum(len(string_split(decode(value), ' '))), 0) AS BIGINT) AS total
FROM feed_messages WHERE topic = 'words' AND value IS NOT NULL
