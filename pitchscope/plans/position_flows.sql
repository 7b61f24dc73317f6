-- Top 30 directed league paths per main position over the last 10 seasons.
WITH t AS (
  SELECT *, CAST(year(transfer_date) + CASE WHEN month(transfer_date) = 1 THEN 0 ELSE 1 END AS INTEGER) AS season_id
  FROM transfer_history WHERE transfer_date IS NOT NULL
), dated AS (
  SELECT * FROM t WHERE season_id <= 2026
), latest AS (
  SELECT max(season_id) AS l FROM dated
), leagues AS (
  SELECT DISTINCT club_id,
         trim(regexp_replace(competition_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS league
  FROM team_details WHERE club_id IS NOT NULL AND competition_name IS NOT NULL
), counted AS (
  SELECT p.main_position, f.league AS from_league, o.league AS to_league, count(*) AS transfers
  FROM dated d CROSS JOIN latest
  JOIN player_profiles p ON p.player_id = d.player_id AND p.main_position IS NOT NULL
  JOIN leagues f ON d.from_team_id = f.club_id
  JOIN leagues o ON d.to_team_id = o.club_id
  WHERE d.season_id >= latest.l - 9
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY main_position ORDER BY transfers DESC, from_league, to_league) AS rank
  FROM counted
)
SELECT main_position, CAST(rank AS INTEGER) AS rank, from_league, to_league, CAST(transfers AS BIGINT) AS transfers
FROM ranked WHERE rank <= 30
