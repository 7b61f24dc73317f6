-- Count and share of each value of the main categorical columns; null is a value of its own.
WITH c AS (
  SELECT 'transfer_history' AS table_name, 'transfer_type' AS column_name, transfer_type AS value,
         count(*) AS rows FROM transfer_history GROUP BY transfer_type
  UNION ALL
  SELECT 'player_profiles', 'position', position, count(*) FROM player_profiles GROUP BY position
  UNION ALL
  SELECT 'player_profiles', 'main_position', main_position, count(*) FROM player_profiles GROUP BY main_position
  UNION ALL
  SELECT 'player_profiles', 'foot', foot, count(*) FROM player_profiles GROUP BY foot
)
SELECT table_name, column_name, value, CAST(rows AS BIGINT) AS rows,
       rows / sum(rows) OVER (PARTITION BY table_name, column_name) AS share
FROM c
