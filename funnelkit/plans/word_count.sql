-- Word counts of the words topic, split on single spaces with trailing empty tokens dropped.
-- DuckDB dialect over views named after the tables; lists are 1-based.
WITH lines AS (SELECT decode(value) AS value FROM feed_messages WHERE topic = 'words' AND value IS NOT NULL)
SELECT word, count(*) AS count
FROM (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM lines)
GROUP BY word
