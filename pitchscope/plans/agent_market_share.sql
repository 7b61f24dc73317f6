-- Per league and agent: represented players and their summed latest market value, with each
-- agent's share of the league's represented players and value.
WITH p AS (
  SELECT player_id, trim(regexp_replace(player_agent_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS agent,
         current_club_id
  FROM player_profiles WHERE player_agent_name IS NOT NULL AND current_club_id IS NOT NULL
), lv AS (
  SELECT player_id, value FROM (
    SELECT player_id, value,
           row_number() OVER (PARTITION BY player_id ORDER BY date_unix DESC, value DESC) AS r
    FROM player_market_value
    WHERE player_id IS NOT NULL AND date_unix IS NOT NULL AND value IS NOT NULL)
  WHERE r = 1
), l AS (
  SELECT DISTINCT club_id, trim(regexp_replace(competition_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS league
  FROM team_details WHERE club_id IS NOT NULL AND competition_name IS NOT NULL
), c AS (
  SELECT l.league, p.agent, count(*) AS players, CAST(coalesce(sum(lv.value), 0) AS DOUBLE) AS market_value
  FROM p JOIN l ON p.current_club_id = l.club_id LEFT JOIN lv ON lv.player_id = p.player_id
  WHERE p.agent <> '' AND l.league <> ''
  GROUP BY 1, 2
), tot AS (
  SELECT league, sum(players) AS league_players, sum(market_value) AS league_market_value FROM c GROUP BY 1
)
SELECT c.league, c.agent AS player_agent_name, c.players, CAST(tot.league_players AS BIGINT) AS league_players,
       c.players / tot.league_players AS player_share, c.market_value,
       CAST(tot.league_market_value AS DOUBLE) AS league_market_value,
       CASE WHEN tot.league_market_value > 0 THEN c.market_value / tot.league_market_value END AS value_share
FROM c JOIN tot ON tot.league = c.league
