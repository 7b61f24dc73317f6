-- Agent by club grid within one league, from that league's top 30 pairs only; other cells 0.
WITH p AS (
  SELECT trim(regexp_replace(player_agent_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS agent, current_club_id
  FROM player_profiles WHERE player_agent_name IS NOT NULL AND current_club_id IS NOT NULL
), t AS (
  SELECT club_id, trim(regexp_replace(club_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS club,
         trim(regexp_replace(competition_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS league
  FROM team_details WHERE club_id IS NOT NULL AND club_name IS NOT NULL AND competition_name IS NOT NULL
), c AS (
  SELECT agent, club, count(*) AS players FROM p JOIN t ON p.current_club_id = t.club_id
  WHERE agent <> '' AND club <> '' AND league = 'Italy Premier Division' GROUP BY 1, 2
), top AS (
  SELECT agent, club, players FROM c ORDER BY players DESC, agent, club LIMIT 30
), agents AS (SELECT DISTINCT agent FROM top), clubs AS (SELECT DISTINCT club FROM top)
SELECT a.agent AS player_agent_name, k.club AS club_name, CAST(coalesce(top.players, 0) AS BIGINT) AS players
FROM agents a CROSS JOIN clubs k LEFT JOIN top ON top.agent = a.agent AND top.club = k.club
