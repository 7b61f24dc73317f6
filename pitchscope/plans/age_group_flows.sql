-- Top 30 directed league paths per age group at transfer over the last 10 seasons.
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
), aged AS (
  SELECT d.*, year(d.transfer_date) - year(p.date_of_birth)
         - CASE WHEN month(d.transfer_date) < month(p.date_of_birth)
                  OR (month(d.transfer_date) = month(p.date_of_birth) AND day(d.transfer_date) < day(p.date_of_birth))
                THEN 1 ELSE 0 END AS age
  FROM dated d JOIN player_profiles p ON p.player_id = d.player_id AND p.date_of_birth IS NOT NULL
), grouped AS (
  SELECT *, CASE WHEN age <= 20 THEN 'under 21' WHEN age <= 24 THEN '21-24' WHEN age <= 28 THEN '25-28'
                 WHEN age <= 32 THEN '29-32' ELSE '33+' END AS age_group
  FROM aged
), counted AS (
  SELECT g.age_group, f.league AS from_league, o.league AS to_league, count(*) AS transfers
  FROM grouped g CROSS JOIN latest
  JOIN leagues f ON g.from_team_id = f.club_id
  JOIN leagues o ON g.to_team_id = o.club_id
  WHERE g.season_id >= latest.l - 9
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY age_group ORDER BY transfers DESC, from_league, to_league) AS rank
  FROM counted
)
SELECT age_group, CAST(rank AS INTEGER) AS rank, from_league, to_league, CAST(transfers AS BIGINT) AS transfers
FROM ranked WHERE rank <= 30
