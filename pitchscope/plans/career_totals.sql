-- Career sums of the twelve metrics over rows whose season label parses (up to 2026); all-null stays null.
WITH s AS (
  SELECT *, 2000 + CAST(NULLIF(regexp_extract(trim(season_name), '(\d{2})[/-](\d{2})', 2), '') AS INTEGER) AS season_year
  FROM player_performances
)
SELECT player_id,
  CAST(sum(nb_in_group) AS BIGINT) AS nb_in_group_total,
  CAST(sum(nb_on_pitch) AS BIGINT) AS nb_on_pitch_total,
  CAST(sum(goals) AS BIGINT) AS goals_total,
  CAST(sum(assists) AS BIGINT) AS assists_total,
  CAST(sum(own_goals) AS BIGINT) AS own_goals_total,
  CAST(sum(yellow_cards) AS BIGINT) AS yellow_cards_total,
  CAST(sum(second_yellow_cards) AS BIGINT) AS second_yellow_cards_total,
  CAST(sum(direct_red_cards) AS BIGINT) AS direct_red_cards_total,
  CAST(sum(penalty_goals) AS BIGINT) AS penalty_goals_total,
  CAST(sum(minutes_played) AS BIGINT) AS minutes_played_total,
  CAST(sum(goals_conceded) AS BIGINT) AS goals_conceded_total,
  CAST(sum(clean_sheets) AS BIGINT) AS clean_sheets_total
FROM s
WHERE season_year IS NOT NULL AND season_year <= 2026
GROUP BY 1
