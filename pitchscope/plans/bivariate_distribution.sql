-- Joint 10 x 10 equal-width bins of appearances and goals over rows where both are present.
WITH v AS (SELECT CAST(nb_on_pitch AS DOUBLE) AS x, CAST(goals AS DOUBLE) AS y FROM player_performances
           WHERE nb_on_pitch IS NOT NULL AND goals IS NOT NULL),
r AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM v)
SELECT CAST(CASE WHEN xh = xl THEN 1 ELSE least(greatest(CAST(floor((x - xl) / ((xh - xl) / 10)) AS INTEGER) + 1, 1), 10) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN yh = yl THEN 1 ELSE least(greatest(CAST(floor((y - yl) / ((yh - yl) / 10)) AS INTEGER) + 1, 1), 10) END AS INTEGER) AS y_bin,
       CAST(count(*) AS BIGINT) AS rows
FROM v, r
GROUP BY 1, 2
