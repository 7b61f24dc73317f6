-- Teammate birth-country matrix on the 30 countries most often at either end of an edge.
WITH countries AS (
  SELECT player_id, trim(country_of_birth) AS country
  FROM player_profiles WHERE country_of_birth IS NOT NULL AND trim(country_of_birth) <> ''
), pairs AS (
  SELECT least(ca.country, cb.country) AS a, greatest(ca.country, cb.country) AS b, count(*) AS n
  FROM player_teammates_played_with t
  JOIN countries ca ON t.player_id = ca.player_id
  JOIN countries cb ON t.teammate_player_id = cb.player_id
  GROUP BY 1, 2
), kept AS (
  SELECT * FROM pairs 
), ends AS (
  SELECT c, sum(n) AS endpoints FROM (SELECT a AS c, n FROM kept UNION ALL SELECT b, n FROM kept) GROUP BY c
), top AS (
  SELECT c, row_number() OVER (ORDER BY endpoints DESC, c) AS r FROM ends ORDER BY r LIMIT 30
), cells AS (SELECT a AS x, b AS y, n FROM kept UNION ALL SELECT b, a, n FROM kept WHERE a <> b)
SELECT r1.c AS row_country, r2.c AS col_country, CAST(r1.r AS INTEGER) AS row_rank, CAST(r2.r AS INTEGER) AS col_rank,
       CAST(coalesce(cells.n, 0) AS BIGINT) AS edges
FROM top r1 CROSS JOIN top r2 LEFT JOIN cells ON cells.x = r1.c AND cells.y = r2.c
