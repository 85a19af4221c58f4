-- Per ad source, [bid, deal] sums repeated under ten salted keys.
-- DuckDB dialect over views named after the tables; lists are 1-based.
WITH s AS (
  SELECT ad_source_id, CAST(sum(coalesce(strategy_price, 0)) AS BIGINT) AS b, CAST(sum(coalesce(deal_price, 0)) AS BIGINT) AS d
  FROM ad_requests WHERE ad_source_id IS NOT NULL GROUP BY ad_source_id
)
SELECT ad_source_id || CAST(i AS VARCHAR) AS key, [b, d] AS sums FROM s, range(1, 11) r(i)
