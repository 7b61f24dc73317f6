-- Directed league-to-league transfer counts over the last 5, 10 and 15 seasons.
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
), spans AS (
  SELECT * FROM (VALUES (5), (10), (15)) AS s(span_seasons)
)
SELECT CAST(s.span_seasons AS INTEGER) AS span_seasons, f.league AS from_league, o.league AS to_league,
       CAST(count(*) AS BIGINT) AS transfers
FROM dated d
CROSS JOIN latest
JOIN spans s ON d.season_id >= latest.l - s.span_seasons + 1
JOIN leagues f ON d.from_team_id = f.club_id
JOIN leagues o ON d.to_team_id = o.club_id
GROUP BY 1, 2, 3
