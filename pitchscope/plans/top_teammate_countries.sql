-- The 30 birth countries most often at either end of teammate edges.
WITH countries AS (
  SELECT player_id, trim(country_of_birth) AS country
  FROM player_profiles
  WHERE country_of_birth IS NOT NULL AND trim(country_of_birth) <> ''
), ends AS (
  SELECT ca.country AS x, cb.country AS y
  FROM player_teammates_played_with t
  JOIN countries ca ON t.player_id = ca.player_id
  JOIN countries cb ON t.teammate_player_id = cb.player_id
), counted AS (
  SELECT country, count(*) AS endpoints
  FROM (SELECT x AS country FROM ends UNION ALL SELECT y FROM ends) GROUP BY 1
)
SELECT country, CAST(endpoints AS BIGINT) AS endpoints,
       CAST(row_number() OVER (ORDER BY endpoints DESC, country) AS INTEGER) AS rank
FROM counted
ORDER BY rank
LIMIT 30
