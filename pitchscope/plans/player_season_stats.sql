-- Per player and parsed season (up to 2026): sums of the twelve metrics, all-null sums as 0.
WITH s AS (
  SELECT *, 2000 + CAST(NULLIF(regexp_extract(trim(season_name), '(\d{2})[/-](\d{2})', 2), '') AS INTEGER) AS season_year
  FROM player_performances
)
SELECT player_id, CAST(season_year AS INTEGER) AS season_year,
  CAST(coalesce(sum(nb_in_group), 0) AS BIGINT) AS nb_in_group,
  CAST(coalesce(sum(nb_on_pitch), 0) AS BIGINT) AS nb_on_pitch,
  CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals,
  CAST(coalesce(sum(assists), 0) AS BIGINT) AS assists,
  CAST(coalesce(sum(own_goals), 0) AS BIGINT) AS own_goals,
  CAST(coalesce(sum(yellow_cards), 0) AS BIGINT) AS yellow_cards,
  CAST(coalesce(sum(second_yellow_cards), 0) AS BIGINT) AS second_yellow_cards,
  CAST(coalesce(sum(direct_red_cards), 0) AS BIGINT) AS direct_red_cards,
  CAST(coalesce(sum(penalty_goals), 0) AS BIGINT) AS penalty_goals,
  CAST(coalesce(sum(minutes_played), 0) AS BIGINT) AS minutes_played,
  CAST(coalesce(sum(goals_conceded), 0) AS BIGINT) AS goals_conceded,
  CAST(coalesce(sum(clean_sheets), 0) AS BIGINT) AS clean_sheets
FROM s
WHERE season_year IS NOT NULL AND season_year <= 2026
GROUP BY 1, 2
