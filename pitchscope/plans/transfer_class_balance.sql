-- Players and share per value of the transfer label over the transfer feature table.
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
    CAST(coalesce(sum(nb_in_group) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS nb_in_group_3yr,
    CAST(coalesce(sum(nb_on_pitch) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS nb_on_pitch_3yr,
    CAST(coalesce(sum(goals) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS goals_3yr,
    CAST(coalesce(sum(assists) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS assists_3yr,
    CAST(coalesce(sum(own_goals) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS own_goals_3yr,
    CAST(coalesce(sum(yellow_cards) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS yellow_cards_3yr,
    CAST(coalesce(sum(second_yellow_cards) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS second_yellow_cards_3yr,
    CAST(coalesce(sum(direct_red_cards) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS direct_red_cards_3yr,
    CAST(coalesce(sum(penalty_goals) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS penalty_goals_3yr,
    CAST(coalesce(sum(minutes_played) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS minutes_played_3yr,
    CAST(coalesce(sum(goals_conceded) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS goals_conceded_3yr,
    CAST(coalesce(sum(clean_sheets) FILTER (WHERE sy >= c - 2), 0) AS BIGINT) AS clean_sheets_3yr,
    CAST(coalesce(sum(nb_in_group), 0) AS BIGINT) AS nb_in_group_6yr,
    CAST(coalesce(sum(nb_on_pitch), 0) AS BIGINT) AS nb_on_pitch_6yr,
    CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals_6yr,
    CAST(coalesce(sum(assists), 0) AS BIGINT) AS assists_6yr,
    CAST(coalesce(sum(own_goals), 0) AS BIGINT) AS own_goals_6yr,
    CAST(coalesce(sum(yellow_cards), 0) AS BIGINT) AS yellow_cards_6yr,
    CAST(coalesce(sum(second_yellow_cards), 0) AS BIGINT) AS second_yellow_cards_6yr,
    CAST(coalesce(sum(direct_red_cards), 0) AS BIGINT) AS direct_red_cards_6yr,
    CAST(coalesce(sum(penalty_goals), 0) AS BIGINT) AS penalty_goals_6yr,
    CAST(coalesce(sum(minutes_played), 0) AS BIGINT) AS minutes_played_6yr,
    CAST(coalesce(sum(goals_conceded), 0) AS BIGINT) AS goals_conceded_6yr,
    CAST(coalesce(sum(clean_sheets), 0) AS BIGINT) AS clean_sheets_6yr
  FROM perf, tc WHERE sy BETWEEN greatest(2015, c - 5) AND c
  GROUP BY player_id
), jf AS (
  SELECT player_id,
    CAST(coalesce(sum(days_missed) FILTER (WHERE sy >= c - 2), 0) AS DOUBLE) AS days_missed_inj_3yr,
    CAST(coalesce(sum(games_missed) FILTER (WHERE sy >= c - 2), 0) AS DOUBLE) AS games_missed_inj_3yr,
    CAST(coalesce(sum(days_missed), 0) AS DOUBLE) AS days_missed_inj_6yr,
    CAST(coalesce(sum(games_missed), 0) AS DOUBLE) AS games_missed_inj_6yr
  FROM inj, tc WHERE sy BETWEEN greatest(2015, c - 5) AND c
  GROUP BY player_id
), nf AS (
  SELECT player_id, CAST(coalesce(sum(matches), 0) AS BIGINT) AS matches_nat,
         CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals_nat
  FROM player_national_performances GROUP BY player_id
), pop AS (
  SELECT player_id FROM pf UNION SELECT player_id FROM jf UNION SELECT player_id FROM nf
), moved AS (
  SELECT DISTINCT player_id FROM tk, tc WHERE season = t
), labelled AS (
  SELECT pop.player_id, CASE WHEN moved.player_id IS NULL THEN 0 ELSE 1 END AS transferred
  FROM pop LEFT JOIN moved ON moved.player_id = pop.player_id
)
SELECT CAST(transferred AS INTEGER) AS transferred, CAST(count(*) AS BIGINT) AS players,
       count(*) / sum(count(*)) OVER () AS share
FROM labelled GROUP BY transferred
