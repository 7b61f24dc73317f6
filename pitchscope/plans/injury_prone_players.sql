-- Players whose days missed over seasons 2024 to 2026 exceed the exact 95th percentile
-- (linear interpolation) over every player injured in those seasons.
WITH s AS (
  SELECT *, 2000 + CAST(NULLIF(regexp_extract(trim(season_name), '(\d{2})[/-](\d{2})', 2), '') AS INTEGER) AS season_year
  FROM player_injuries
), load AS (
  SELECT player_id, count(*) AS injuries,
         CAST(coalesce(sum(days_missed), 0) AS DOUBLE) AS days_missed,
         CAST(coalesce(sum(games_missed), 0) AS DOUBLE) AS games_missed
  FROM s WHERE season_year BETWEEN 2024 AND 2026 AND player_id IS NOT NULL
  GROUP BY 1
), t AS (SELECT quantile_cont(days_missed, 0.95) AS q FROM load)
SELECT player_id, injuries, days_missed, games_missed, t.q AS days_threshold
FROM load JOIN t ON load.days_missed > t.q
