-- Performance rows whose label has a leftmost NN/NN or NN-NN part, with 2000 plus its second number, up to 2026.
WITH s AS (
  SELECT *, 2000 + CAST(NULLIF(regexp_extract(trim(season_name), '(\d{2})[/-](\d{2})', 2), '') AS INTEGER) AS season_year
  FROM player_performances
)
SELECT player_id, season_name, competition_id, team_id, CAST(season_year AS INTEGER) AS season_year
FROM s WHERE season_year IS NOT NULL AND season_year <= 2026
