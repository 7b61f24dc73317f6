-- Symmetric country by country matrix of dual citizenships among national-team players; diagonal 0.
WITH eligible AS (
  SELECT DISTINCT player_id FROM player_national_performances WHERE matches > 0
), lists AS (
  SELECT p.player_id,
         list_distinct(list_filter(list_transform(string_split(p.citizenship, '  '),
                                                  lambda x: trim(x)), lambda x: x <> '')) AS c
  FROM player_profiles p JOIN eligible e ON p.player_id = e.player_id
  WHERE p.citizenship IS NOT NULL
), items AS (SELECT player_id, unnest(c) AS country FROM lists),
pairs AS (
  SELECT a.country AS a, b.country AS b, count(*) AS n
  FROM items a JOIN items b ON a.player_id = b.player_id AND a.country < b.country GROUP BY 1, 2
), axis AS (SELECT a AS c FROM pairs UNION SELECT b FROM pairs),
cells AS (SELECT a AS r, b AS k, n FROM pairs UNION ALL SELECT b, a, n FROM pairs)
SELECT x.c AS row_country, y.c AS col_country, CAST(coalesce(cells.n, 0) AS BIGINT) AS players
FROM axis x CROSS JOIN axis y LEFT JOIN cells ON cells.r = x.c AND cells.k = y.c
