-- Per player: the latest valuation (same-day ties to the larger value) against the last valuation
-- on or before 1, 3 and 5 calendar years earlier.
WITH v AS (
  SELECT player_id, date_unix, value FROM player_market_value
  WHERE player_id IS NOT NULL AND date_unix IS NOT NULL AND value IS NOT NULL
), latest AS (
  SELECT player_id, date_unix AS latest_unix, value AS latest_value,
         CAST(DATE '1970-01-01' + CAST(floor(date_unix / 86400) AS INTEGER) AS DATE) AS latest_date
  FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY date_unix DESC, value DESC) AS r FROM v)
  WHERE r = 1
), cuts AS (
  SELECT *,
         date_diff('day', DATE '1970-01-01', CAST(latest_date - INTERVAL 1 YEAR AS DATE)) * 86400 AS cut1,
         date_diff('day', DATE '1970-01-01', CAST(latest_date - INTERVAL 3 YEAR AS DATE)) * 86400 AS cut3,
         date_diff('day', DATE '1970-01-01', CAST(latest_date - INTERVAL 5 YEAR AS DATE)) * 86400 AS cut5
  FROM latest
), at1 AS (
  SELECT player_id, value FROM (
    SELECT v.player_id, v.value,
           row_number() OVER (PARTITION BY v.player_id ORDER BY v.date_unix DESC, v.value DESC) AS r
    FROM v JOIN cuts c ON c.player_id = v.player_id WHERE v.date_unix <= c.cut1) WHERE r = 1
), at3 AS (
  SELECT player_id, value FROM (
    SELECT v.player_id, v.value,
           row_number() OVER (PARTITION BY v.player_id ORDER BY v.date_unix DESC, v.value DESC) AS r
    FROM v JOIN cuts c ON c.player_id = v.player_id WHERE v.date_unix <= c.cut3) WHERE r = 1
), at5 AS (
  SELECT player_id, value FROM (
    SELECT v.player_id, v.value,
           row_number() OVER (PARTITION BY v.player_id ORDER BY v.date_unix DESC, v.value DESC) AS r
    FROM v JOIN cuts c ON c.player_id = v.player_id WHERE v.date_unix <= c.cut5) WHERE r = 1
)
SELECT c.player_id, c.latest_date, c.latest_value,
       a1.value AS value_1y, c.latest_value - a1.value AS change_1y,
       CASE WHEN a1.value > 0 THEN (c.latest_value - a1.value) / a1.value END AS pct_change_1y,
       a3.value AS value_3y, c.latest_value - a3.value AS change_3y,
       CASE WHEN a3.value > 0 THEN (c.latest_value - a3.value) / a3.value END AS pct_change_3y,
       a5.value AS value_5y, c.latest_value - a5.value AS change_5y,
       CASE WHEN a5.value > 0 THEN (c.latest_value - a5.value) / a5.value END AS pct_change_5y
FROM cuts c
LEFT JOIN at1 a1 ON a1.player_id = c.player_id
LEFT JOIN at3 a3 ON a3.player_id = c.player_id
LEFT JOIN at5 a5 ON a5.player_id = c.player_id
