-- The request rows, as a multiset.
-- DuckDB dialect over views named after the tables; lists are 1-based.
SELECT * FROM ad_requests
