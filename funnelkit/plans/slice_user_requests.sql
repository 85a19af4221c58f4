-- Every request row of the most frequent non-null user (ties: the smallest id).
-- DuckDB dialect over views named after the tables.
SELECT * FROM ad_requests
WHERE user_id = (SELECT user_id FROM ad_requests WHERE user_id IS NOT NULL GROUP BY user_id
                 ORDER BY count(*) DESC, user_id ASC LIMIT 1)
