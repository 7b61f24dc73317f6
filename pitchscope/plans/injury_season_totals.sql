-- Per player and parsed season (up to 2026): days and games missed, all-null sums as 0.
WITH s AS (
  SELECT *, 2000 + CAST(NULLIF(regexp_extract(trim(season_name), '(\d{2})[/-](\d{2})', 2), '') AS INTEGER) AS season_year
  FROM player_injuries
)
SELECT player_id, CAST(season_year AS INTEGER) AS season_year,
       CAST(coalesce(sum(days_missed), 0) AS DOUBLE) AS days_missed,
       CAST(coalesce(sum(games_missed), 0) AS DOUBLE) AS games_missed
FROM s WHERE season_year IS NOT NULL AND season_year <= 2026
GROUP BY 1, 2
