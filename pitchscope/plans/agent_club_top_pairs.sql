-- Top 30 agent-club pairs by players, from profiles joined to their current club.
WITH p AS (
  SELECT trim(regexp_replace(player_agent_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS player_agent_name,
         current_club_id
  FROM player_profiles
  WHERE player_agent_name IS NOT NULL AND current_club_id IS NOT NULL
), t AS (
  SELECT club_id,
         trim(regexp_replace(club_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS club_name,
         trim(regexp_replace(competition_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS competition_name
  FROM team_details
  WHERE club_id IS NOT NULL AND club_name IS NOT NULL AND competition_name IS NOT NULL
), c AS (
  SELECT p.player_agent_name, t.club_name, count(*) AS players
  FROM p JOIN t ON p.current_club_id = t.club_id
  WHERE p.player_agent_name <> '' AND t.club_name <> '' AND t.competition_name <> ''
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY players DESC, player_agent_name, club_name) AS INTEGER) AS rank,
       player_agent_name, club_name, CAST(players AS BIGINT) AS players
FROM c
ORDER BY rank
LIMIT 30
