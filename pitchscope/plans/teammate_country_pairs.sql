-- Teammate edges counted by unordered pair of birth countries, ranked by count then pair.
WITH countries AS (
  SELECT player_id, trim(country_of_birth) AS country
  FROM player_profiles
  WHERE country_of_birth IS NOT NULL AND trim(country_of_birth) <> ''
), edges AS (
  SELECT ca.country AS x, cb.country AS y
  FROM player_teammates_played_with t
  JOIN countries ca ON t.player_id = ca.player_id
  JOIN countries cb ON t.teammate_player_id = cb.player_id
  WHERE t.player_id IS NOT NULL AND t.teammate_player_id IS NOT NULL
), pairs AS (
  SELECT least(x, y) AS country_a, greatest(x, y) AS country_b, count(*) AS edges
  FROM edges GROUP BY 1, 2
)
SELECT country_a || ' | ' || country_b AS pair, country_a, country_b,
       CAST(edges AS BIGINT) AS edges,
       CAST(row_number() OVER (ORDER BY edges DESC, country_a || ' | ' || country_b) AS INTEGER) AS rank
FROM pairs
