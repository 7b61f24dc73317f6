-- Agent by club grid on the axes of the top 30 pairs (numbered by first appearance), holding all counts.
WITH p AS (
  SELECT trim(regexp_replace(player_agent_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS agent, current_club_id
  FROM player_profiles WHERE player_agent_name IS NOT NULL AND current_club_id IS NOT NULL
), t AS (
  SELECT club_id, trim(regexp_replace(club_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS club,
         trim(regexp_replace(competition_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS league
  FROM team_details WHERE club_id IS NOT NULL AND club_name IS NOT NULL AND competition_name IS NOT NULL
), c AS (
  SELECT agent, club, count(*) AS players FROM p JOIN t ON p.current_club_id = t.club_id
  WHERE agent <> '' AND club <> '' AND league <> '' GROUP BY 1, 2
), top AS (
  SELECT agent, club, row_number() OVER (ORDER BY players DESC, agent, club) AS rank FROM c
  ORDER BY rank LIMIT 30
), agents AS (
  SELECT agent, CAST(row_number() OVER (ORDER BY min(rank)) AS INTEGER) AS agent_rank FROM top GROUP BY agent
), clubs AS (
  SELECT club, CAST(row_number() OVER (ORDER BY min(rank)) AS INTEGER) AS club_rank FROM top GROUP BY club
)
SELECT a.agent AS player_agent_name, k.club AS club_name, a.agent_rank, k.club_rank,
       CAST(coalesce(c.players, 0) AS BIGINT) AS players
FROM agents a CROSS JOIN clubs k LEFT JOIN c ON c.agent = a.agent AND c.club = k.club
