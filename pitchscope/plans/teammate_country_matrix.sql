-- Full symmetric birth-country matrix of teammate edges; the same-country count once on the diagonal.
WITH countries AS (
  SELECT player_id, trim(country_of_birth) AS country
  FROM player_profiles WHERE country_of_birth IS NOT NULL AND trim(country_of_birth) <> ''
), pairs AS (
  SELECT least(ca.country, cb.country) AS a, greatest(ca.country, cb.country) AS b, count(*) AS n
  FROM player_teammates_played_with t
  JOIN countries ca ON t.player_id = ca.player_id
  JOIN countries cb ON t.teammate_player_id = cb.player_id
  GROUP BY 1, 2
), axis AS (SELECT a AS c FROM pairs UNION SELECT b FROM pairs),
cells AS (SELECT a AS r, b AS k, n FROM pairs UNION ALL SELECT b, a, n FROM pairs WHERE a <> b)
SELECT x.c AS row_country, y.c AS col_country, CAST(coalesce(cells.n, 0) AS BIGINT) AS edges
FROM axis x CROSS JOIN axis y LEFT JOIN cells ON cells.r = x.c AND cells.k = y.c
