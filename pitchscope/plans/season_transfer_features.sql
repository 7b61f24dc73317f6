-- Trailing sums (_last3, _last6) and the 2025 season block, without national totals.
-- Written for data whose cut-off season C is 2025, as the tables have it.
WITH ts AS (
  SELECT player_id, CAST(year(transfer_date) + CASE WHEN month(transfer_date) = 1 THEN 0 ELSE 1 END AS INTEGER) AS season
  FROM transfer_history WHERE transfer_date IS NOT NULL
), tk AS (
  SELECT * FROM ts WHERE season BETWEEN 2015 AND 2026
), tc AS (
  SELECT max(season) AS t,
         coalesce(max(season) FILTER (WHERE season < (SELECT max(season) FROM tk)), max(season) - 1) AS c
  FROM tk
), perf AS (
  SELECT p.*, 2000 + CAST(NULLIF(regexp_extract(trim(season_name), '(\d{2})[/-](\d{2})', 2), '') AS INTEGER) AS sy
  FROM player_performances p
), inj AS (
  SELECT i.*, 2000 + CAST(NULLIF(regexp_extract(trim(season_name), '(\d{2})[/-](\d{2})', 2), '') AS INTEGER) AS sy
  FROM player_injuries i
), pf AS (
  SELECT player_id,
    CAST(coalesce(sum(nb_in_group) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS nb_in_group_last3,
    CAST(coalesce(sum(nb_on_pitch) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS nb_on_pitch_last3,
    CAST(coalesce(sum(goals) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS goals_last3,
    CAST(coalesce(sum(assists) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS assists_last3,
    CAST(coalesce(sum(own_goals) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS own_goals_last3,
    CAST(coalesce(sum(yellow_cards) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS yellow_cards_last3,
    CAST(coalesce(sum(second_yellow_cards) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS second_yellow_cards_last3,
    CAST(coalesce(sum(direct_red_cards) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS direct_red_cards_last3,
    CAST(coalesce(sum(penalty_goals) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS penalty_goals_last3,
    CAST(coalesce(sum(minutes_played) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS minutes_played_last3,
    CAST(coalesce(sum(goals_conceded) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS goals_conceded_last3,
    CAST(coalesce(sum(clean_sheets) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS clean_sheets_last3,
    CAST(coalesce(sum(nb_in_group), 0) AS BIGINT) AS nb_in_group_last6,
    CAST(coalesce(sum(nb_on_pitch), 0) AS BIGINT) AS nb_on_pitch_last6,
    CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals_last6,
    CAST(coalesce(sum(assists), 0) AS BIGINT) AS assists_last6,
    CAST(coalesce(sum(own_goals), 0) AS BIGINT) AS own_goals_last6,
    CAST(coalesce(sum(yellow_cards), 0) AS BIGINT) AS yellow_cards_last6,
    CAST(coalesce(sum(second_yellow_cards), 0) AS BIGINT) AS second_yellow_cards_last6,
    CAST(coalesce(sum(direct_red_cards), 0) AS BIGINT) AS direct_red_cards_last6,
    CAST(coalesce(sum(penalty_goals), 0) AS BIGINT) AS penalty_goals_last6,
    CAST(coalesce(sum(minutes_played), 0) AS BIGINT) AS minutes_played_last6,
    CAST(coalesce(sum(goals_conceded), 0) AS BIGINT) AS goals_conceded_last6,
    CAST(coalesce(sum(clean_sheets), 0) AS BIGINT) AS clean_sheets_last6,
    CAST(coalesce(sum(nb_in_group) FILTER (WHERE sy = 2025), 0) AS BIGINT) AS season_2025_nb_in_group,
    CAST(coalesce(sum(nb_on_pitch) FILTER (WHERE sy = 2025), 0) AS BIGINT) AS season_2025_nb_on_pitch,
    CAST(coalesce(sum(goals) FILTER (WHERE sy = 2025), 0) AS BIGINT) AS season_2025_goals,
    CAST(coalesce(sum(assists) FILTER (WHERE sy = 2025), 0) AS BIGINT) AS season_2025_assists,
    CAST(coalesce(sum(own_goals) FILTER (WHERE sy = 2025), 0) AS BIGINT) AS season_2025_own_goals,
    CAST(coalesce(sum(yellow_cards) FILTER (WHERE sy = 2025), 0) AS BIGINT) AS season_2025_yellow_cards,
    CAST(coalesce(sum(second_yellow_cards) FILTER (WHERE sy = 2025), 0) AS BIGINT) AS season_2025_second_yellow_cards,
    CAST(coalesce(sum(direct_red_cards) FILTER (WHERE sy = 2025), 0) AS BIGINT) AS season_2025_direct_red_cards,
    CAST(coalesce(sum(penalty_goals) FILTER (WHERE sy = 2025), 0) AS BIGINT) AS season_2025_penalty_goals,
    CAST(coalesce(sum(minutes_played) FILTER (WHERE sy = 2025), 0) AS BIGINT) AS season_2025_minutes_played,
    CAST(coalesce(sum(goals_conceded) FILTER (WHERE sy = 2025), 0) AS BIGINT) AS season_2025_goals_conceded,
    CAST(coalesce(sum(clean_sheets) FILTER (WHERE sy = 2025), 0) AS BIGINT) AS season_2025_clean_sheets
  FROM perf, tc WHERE sy BETWEEN greatest(2015, c - 5) AND c
  GROUP BY player_id
), jf AS (
  SELECT player_id,
    CAST(coalesce(sum(days_missed) FILTER (WHERE sy >= c - 2), 0) AS DOUBLE) AS days_missed_last3,
    CAST(coalesce(sum(games_missed) FILTER (WHERE sy >= c - 2), 0) AS DOUBLE) AS games_missed_last3,
    CAST(coalesce(sum(days_missed), 0) AS DOUBLE) AS days_missed_last6,
    CAST(coalesce(sum(games_missed), 0) AS DOUBLE) AS games_missed_last6
  FROM inj, tc WHERE sy BETWEEN greatest(2015, c - 5) AND c
  GROUP BY player_id
), pop AS (
  SELECT player_id FROM pf UNION SELECT player_id FROM jf
), moved AS (
  SELECT DISTINCT player_id FROM tk, tc WHERE season = t
)
SELECT pop.player_id,
       coalesce(pf.nb_in_group_last3, 0) AS nb_in_group_last3,
       coalesce(pf.nb_on_pitch_last3, 0) AS nb_on_pitch_last3,
       coalesce(pf.goals_last3, 0) AS goals_last3,
       coalesce(pf.assists_last3, 0) AS assists_last3,
       coalesce(pf.own_goals_last3, 0) AS own_goals_last3,
       coalesce(pf.yellow_cards_last3, 0) AS yellow_cards_last3,
       coalesce(pf.second_yellow_cards_last3, 0) AS second_yellow_cards_last3,
       coalesce(pf.direct_red_cards_last3, 0) AS direct_red_cards_last3,
       coalesce(pf.penalty_goals_last3, 0) AS penalty_goals_last3,
       coalesce(pf.minutes_played_last3, 0) AS minutes_played_last3,
       coalesce(pf.goals_conceded_last3, 0) AS goals_conceded_last3,
       coalesce(pf.clean_sheets_last3, 0) AS clean_sheets_last3,
       coalesce(pf.nb_in_group_last6, 0) AS nb_in_group_last6,
       coalesce(pf.nb_on_pitch_last6, 0) AS nb_on_pitch_last6,
       coalesce(pf.goals_last6, 0) AS goals_last6,
       coalesce(pf.assists_last6, 0) AS assists_last6,
       coalesce(pf.own_goals_last6, 0) AS own_goals_last6,
       coalesce(pf.yellow_cards_last6, 0) AS yellow_cards_last6,
       coalesce(pf.second_yellow_cards_last6, 0) AS second_yellow_cards_last6,
       coalesce(pf.direct_red_cards_last6, 0) AS direct_red_cards_last6,
       coalesce(pf.penalty_goals_last6, 0) AS penalty_goals_last6,
       coalesce(pf.minutes_played_last6, 0) AS minutes_played_last6,
       coalesce(pf.goals_conceded_last6, 0) AS goals_conceded_last6,
       coalesce(pf.clean_sheets_last6, 0) AS clean_sheets_last6,
       coalesce(jf.days_missed_last3, 0) AS days_missed_last3,
       coalesce(jf.games_missed_last3, 0) AS games_missed_last3,
       coalesce(jf.days_missed_last6, 0) AS days_missed_last6,
       coalesce(jf.games_missed_last6, 0) AS games_missed_last6,
       coalesce(pf.season_2025_nb_in_group, 0) AS season_2025_nb_in_group,
       coalesce(pf.season_2025_nb_on_pitch, 0) AS season_2025_nb_on_pitch,
       coalesce(pf.season_2025_goals, 0) AS season_2025_goals,
       coalesce(pf.season_2025_assists, 0) AS season_2025_assists,
       coalesce(pf.season_2025_own_goals, 0) AS season_2025_own_goals,
       coalesce(pf.season_2025_yellow_cards, 0) AS season_2025_yellow_cards,
       coalesce(pf.season_2025_second_yellow_cards, 0) AS season_2025_second_yellow_cards,
       coalesce(pf.season_2025_direct_red_cards, 0) AS season_2025_direct_red_cards,
       coalesce(pf.season_2025_penalty_goals, 0) AS season_2025_penalty_goals,
       coalesce(pf.season_2025_minutes_played, 0) AS season_2025_minutes_played,
       coalesce(pf.season_2025_goals_conceded, 0) AS season_2025_goals_conceded,
       coalesce(pf.season_2025_clean_sheets, 0) AS season_2025_clean_sheets,
       CAST(CASE WHEN moved.player_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS transferred
FROM pop
LEFT JOIN pf ON pf.player_id = pop.player_id
LEFT JOIN jf ON jf.player_id = pop.player_id
LEFT JOIN moved ON moved.player_id = pop.player_id
