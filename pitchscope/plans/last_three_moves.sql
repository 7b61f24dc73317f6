-- The three newest dated moves (season up to 2026) of each player, as clubs left and joined.
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY player_id
                               ORDER BY transfer_date DESC, scraped_at DESC, to_team_id DESC,
                                        from_team_id DESC) AS r
  FROM transfer_history
  WHERE transfer_date IS NOT NULL
    AND year(transfer_date) + CASE WHEN month(transfer_date) = 1 THEN 0 ELSE 1 END <= 2026
)
SELECT player_id,
  max(CASE WHEN r = 1 THEN from_team_id END) AS move_1_from_team_id,
  max(CASE WHEN r = 1 THEN to_team_id END) AS move_1_to_team_id,
  max(CASE WHEN r = 2 THEN from_team_id END) AS move_2_from_team_id,
  max(CASE WHEN r = 2 THEN to_team_id END) AS move_2_to_team_id,
  max(CASE WHEN r = 3 THEN from_team_id END) AS move_3_from_team_id,
  max(CASE WHEN r = 3 THEN to_team_id END) AS move_3_to_team_id
FROM t
GROUP BY 1
