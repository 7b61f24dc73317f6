-- Per league of the lending club and season: distinct loans, and those followed by a return.
WITH moves AS (
  SELECT player_id, transfer_date, from_team_id, to_team_id, transfer_type FROM transfer_history
  UNION ALL
  SELECT player_id, transfer_date, from_team_id, to_team_id, transfer_type FROM loan_moves
), loans AS (
  SELECT DISTINCT player_id, transfer_date, from_team_id, to_team_id,
         CAST(year(transfer_date) + CASE WHEN month(transfer_date) = 1 THEN 0 ELSE 1 END AS INTEGER) AS season_id
  FROM moves WHERE transfer_type = 'Loan' AND transfer_date IS NOT NULL
), judged AS (
  SELECT loans.*, EXISTS (
           SELECT 1 FROM moves e
           WHERE e.transfer_type = 'End of loan' AND e.player_id = loans.player_id
             AND e.from_team_id = loans.to_team_id AND e.to_team_id = loans.from_team_id
             AND e.transfer_date > loans.transfer_date) AS back
  FROM loans WHERE season_id <= 2026
), leagues AS (
  SELECT DISTINCT club_id,
         trim(regexp_replace(competition_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS league
  FROM team_details WHERE club_id IS NOT NULL AND competition_name IS NOT NULL
)
SELECT league, season_id, CAST(count(*) AS BIGINT) AS loans, CAST(count_if(back) AS BIGINT) AS returned,
       count_if(back) / count(*) AS return_rate
FROM judged JOIN leagues ON leagues.club_id = judged.from_team_id
GROUP BY 1, 2
