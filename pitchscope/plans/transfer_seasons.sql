-- Dated transfers with their season: the year, plus one unless the month is January; up to 2026.
SELECT player_id, transfer_date, from_team_id, to_team_id, transfer_type, scraped_at,
       CAST(year(transfer_date) + CASE WHEN month(transfer_date) = 1 THEN 0 ELSE 1 END AS INTEGER) AS season_id
FROM transfer_history
WHERE transfer_date IS NOT NULL
  AND year(transfer_date) + CASE WHEN month(transfer_date) = 1 THEN 0 ELSE 1 END <= 2026
