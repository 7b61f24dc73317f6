-- One row per profile: the three newest moves, career metric totals and national totals, zero-filled.
WITH s AS (
  SELECT *, 2000 + CAST(NULLIF(regexp_extract(trim(season_name), '(\d{2})[/-](\d{2})', 2), '') AS INTEGER) AS sy
  FROM player_performances
), ct AS (
  SELECT player_id,
    sum(nb_in_group) AS nb_in_group_total,
    sum(nb_on_pitch) AS nb_on_pitch_total,
    sum(goals) AS goals_total,
    sum(assists) AS assists_total,
    sum(own_goals) AS own_goals_total,
    sum(yellow_cards) AS yellow_cards_total,
    sum(second_yellow_cards) AS second_yellow_cards_total,
    sum(direct_red_cards) AS direct_red_cards_total,
    sum(penalty_goals) AS penalty_goals_total,
    sum(minutes_played) AS minutes_played_total,
    sum(goals_conceded) AS goals_conceded_total,
    sum(clean_sheets) AS clean_sheets_total
  FROM s WHERE sy IS NOT NULL AND sy <= 2026 GROUP BY player_id
), nt AS (
  SELECT player_id, sum(matches) AS m, sum(goals) AS g FROM player_national_performances GROUP BY player_id
), mv AS (
  SELECT *, row_number() OVER (PARTITION BY player_id
                               ORDER BY transfer_date DESC, scraped_at DESC, to_team_id DESC, from_team_id DESC) AS r
  FROM transfer_history
  WHERE transfer_date IS NOT NULL
    AND year(transfer_date) + CASE WHEN month(transfer_date) = 1 THEN 0 ELSE 1 END <= 2026
), lm AS (
  SELECT player_id,
    max(CASE WHEN r = 1 THEN from_team_id END) AS move_1_from_team_id,
    max(CASE WHEN r = 1 THEN to_team_id END) AS move_1_to_team_id,
    max(CASE WHEN r = 2 THEN from_team_id END) AS move_2_from_team_id,
    max(CASE WHEN r = 2 THEN to_team_id END) AS move_2_to_team_id,
    max(CASE WHEN r = 3 THEN from_team_id END) AS move_3_from_team_id,
    max(CASE WHEN r = 3 THEN to_team_id END) AS move_3_to_team_id
  FROM mv GROUP BY player_id
)
SELECT p.player_id, p.player_slug,
  lm.move_1_from_team_id, lm.move_1_to_team_id, lm.move_2_from_team_id, lm.move_2_to_team_id,
  lm.move_3_from_team_id, lm.move_3_to_team_id,
  CAST(coalesce(ct.nb_in_group_total, 0) AS BIGINT) AS nb_in_group_total,
  CAST(coalesce(ct.nb_on_pitch_total, 0) AS BIGINT) AS nb_on_pitch_total,
  CAST(coalesce(ct.goals_total, 0) AS BIGINT) AS goals_total,
  CAST(coalesce(ct.assists_total, 0) AS BIGINT) AS assists_total,
  CAST(coalesce(ct.own_goals_total, 0) AS BIGINT) AS own_goals_total,
  CAST(coalesce(ct.yellow_cards_total, 0) AS BIGINT) AS yellow_cards_total,
  CAST(coalesce(ct.second_yellow_cards_total, 0) AS BIGINT) AS second_yellow_cards_total,
  CAST(coalesce(ct.direct_red_cards_total, 0) AS BIGINT) AS direct_red_cards_total,
  CAST(coalesce(ct.penalty_goals_total, 0) AS BIGINT) AS penalty_goals_total,
  CAST(coalesce(ct.minutes_played_total, 0) AS BIGINT) AS minutes_played_total,
  CAST(coalesce(ct.goals_conceded_total, 0) AS BIGINT) AS goals_conceded_total,
  CAST(coalesce(ct.clean_sheets_total, 0) AS BIGINT) AS clean_sheets_total,
  CAST(coalesce(nt.m, 0) AS BIGINT) AS national_matches_total,
  CAST(coalesce(nt.g, 0) AS BIGINT) AS national_goals_total
FROM player_profiles p
LEFT JOIN lm ON lm.player_id = p.player_id
LEFT JOIN ct ON ct.player_id = p.player_id
LEFT JOIN nt ON nt.player_id = p.player_id
