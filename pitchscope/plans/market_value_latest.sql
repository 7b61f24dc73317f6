-- Each player's latest non-null valuation (ties to the larger value) and count of distinct valuations.
WITH v AS (
  SELECT DISTINCT player_id, date_unix, value FROM player_market_value
  WHERE value IS NOT NULL AND player_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY date_unix DESC, value DESC) AS r,
         count(*) OVER (PARTITION BY player_id) AS n
  FROM v
)
SELECT player_id, date_unix,
       CAST(DATE '1970-01-01' + CAST(floor(date_unix / 86400) AS INTEGER) AS DATE) AS latest_date,
       value, CAST(n AS BIGINT) AS valuation_count
FROM ranked WHERE r = 1
