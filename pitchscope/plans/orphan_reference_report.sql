-- Per reference: all rows, null ids, rows whose id matches no target key, and distinct such ids.
WITH c AS (
  SELECT 'transfer_history' AS table_name, 'player_id' AS column_name, 'player_profiles' AS target,
         count(*) AS rows, count(*) FILTER (WHERE r.player_id IS NULL) AS null_refs,
         count(*) FILTER (WHERE r.player_id IS NOT NULL AND k.key IS NULL) AS orphan_refs,
         count(DISTINCT r.player_id) FILTER (WHERE r.player_id IS NOT NULL AND k.key IS NULL) AS distinct_orphans
  FROM transfer_history r LEFT JOIN (SELECT DISTINCT player_id AS key FROM player_profiles) k ON r.player_id = k.key
  UNION ALL
  SELECT 'player_performances' AS table_name, 'player_id' AS column_name, 'player_profiles' AS target,
         count(*) AS rows, count(*) FILTER (WHERE r.player_id IS NULL) AS null_refs,
         count(*) FILTER (WHERE r.player_id IS NOT NULL AND k.key IS NULL) AS orphan_refs,
         count(DISTINCT r.player_id) FILTER (WHERE r.player_id IS NOT NULL AND k.key IS NULL) AS distinct_orphans
  FROM player_performances r LEFT JOIN (SELECT DISTINCT player_id AS key FROM player_profiles) k ON r.player_id = k.key
  UNION ALL
  SELECT 'player_injuries' AS table_name, 'player_id' AS column_name, 'player_profiles' AS target,
         count(*) AS rows, count(*) FILTER (WHERE r.player_id IS NULL) AS null_refs,
         count(*) FILTER (WHERE r.player_id IS NOT NULL AND k.key IS NULL) AS orphan_refs,
         count(DISTINCT r.player_id) FILTER (WHERE r.player_id IS NOT NULL AND k.key IS NULL) AS distinct_orphans
  FROM player_injuries r LEFT JOIN (SELECT DISTINCT player_id AS key FROM player_profiles) k ON r.player_id = k.key
  UNION ALL
  SELECT 'player_national_performances' AS table_name, 'player_id' AS column_name, 'player_profiles' AS target,
         count(*) AS rows, count(*) FILTER (WHERE r.player_id IS NULL) AS null_refs,
         count(*) FILTER (WHERE r.player_id IS NOT NULL AND k.key IS NULL) AS orphan_refs,
         count(DISTINCT r.player_id) FILTER (WHERE r.player_id IS NOT NULL AND k.key IS NULL) AS distinct_orphans
  FROM player_national_performances r LEFT JOIN (SELECT DISTINCT player_id AS key FROM player_profiles) k ON r.player_id = k.key
  UNION ALL
  SELECT 'player_teammates_played_with' AS table_name, 'player_id' AS column_name, 'player_profiles' AS target,
         count(*) AS rows, count(*) FILTER (WHERE r.player_id IS NULL) AS null_refs,
         count(*) FILTER (WHERE r.player_id IS NOT NULL AND k.key IS NULL) AS orphan_refs,
         count(DISTINCT r.player_id) FILTER (WHERE r.player_id IS NOT NULL AND k.key IS NULL) AS distinct_orphans
  FROM player_teammates_played_with r LEFT JOIN (SELECT DISTINCT player_id AS key FROM player_profiles) k ON r.player_id = k.key
  UNION ALL
  SELECT 'player_teammates_played_with' AS table_name, 'teammate_player_id' AS column_name, 'player_profiles' AS target,
         count(*) AS rows, count(*) FILTER (WHERE r.teammate_player_id IS NULL) AS null_refs,
         count(*) FILTER (WHERE r.teammate_player_id IS NOT NULL AND k.key IS NULL) AS orphan_refs,
         count(DISTINCT r.teammate_player_id) FILTER (WHERE r.teammate_player_id IS NOT NULL AND k.key IS NULL) AS distinct_orphans
  FROM player_teammates_played_with r LEFT JOIN (SELECT DISTINCT player_id AS key FROM player_profiles) k ON r.teammate_player_id = k.key
  UNION ALL
  SELECT 'player_market_value' AS table_name, 'player_id' AS column_name, 'player_profiles' AS target,
         count(*) AS rows, count(*) FILTER (WHERE r.player_id IS NULL) AS null_refs,
         count(*) FILTER (WHERE r.player_id IS NOT NULL AND k.key IS NULL) AS orphan_refs,
         count(DISTINCT r.player_id) FILTER (WHERE r.player_id IS NOT NULL AND k.key IS NULL) AS distinct_orphans
  FROM player_market_value r LEFT JOIN (SELECT DISTINCT player_id AS key FROM player_profiles) k ON r.player_id = k.key
  UNION ALL
  SELECT 'player_profiles' AS table_name, 'current_club_id' AS column_name, 'team_details' AS target,
         count(*) AS rows, count(*) FILTER (WHERE r.current_club_id IS NULL) AS null_refs,
         count(*) FILTER (WHERE r.current_club_id IS NOT NULL AND k.key IS NULL) AS orphan_refs,
         count(DISTINCT r.current_club_id) FILTER (WHERE r.current_club_id IS NOT NULL AND k.key IS NULL) AS distinct_orphans
  FROM player_profiles r LEFT JOIN (SELECT DISTINCT club_id AS key FROM team_details) k ON r.current_club_id = k.key
  UNION ALL
  SELECT 'transfer_history' AS table_name, 'from_team_id' AS column_name, 'team_details' AS target,
         count(*) AS rows, count(*) FILTER (WHERE r.from_team_id IS NULL) AS null_refs,
         count(*) FILTER (WHERE r.from_team_id IS NOT NULL AND k.key IS NULL) AS orphan_refs,
         count(DISTINCT r.from_team_id) FILTER (WHERE r.from_team_id IS NOT NULL AND k.key IS NULL) AS distinct_orphans
  FROM transfer_history r LEFT JOIN (SELECT DISTINCT club_id AS key FROM team_details) k ON r.from_team_id = k.key
  UNION ALL
  SELECT 'transfer_history' AS table_name, 'to_team_id' AS column_name, 'team_details' AS target,
         count(*) AS rows, count(*) FILTER (WHERE r.to_team_id IS NULL) AS null_refs,
         count(*) FILTER (WHERE r.to_team_id IS NOT NULL AND k.key IS NULL) AS orphan_refs,
         count(DISTINCT r.to_team_id) FILTER (WHERE r.to_team_id IS NOT NULL AND k.key IS NULL) AS distinct_orphans
  FROM transfer_history r LEFT JOIN (SELECT DISTINCT club_id AS key FROM team_details) k ON r.to_team_id = k.key
  UNION ALL
  SELECT 'player_performances' AS table_name, 'team_id' AS column_name, 'team_details' AS target,
         count(*) AS rows, count(*) FILTER (WHERE r.team_id IS NULL) AS null_refs,
         count(*) FILTER (WHERE r.team_id IS NOT NULL AND k.key IS NULL) AS orphan_refs,
         count(DISTINCT r.team_id) FILTER (WHERE r.team_id IS NOT NULL AND k.key IS NULL) AS distinct_orphans
  FROM player_performances r LEFT JOIN (SELECT DISTINCT club_id AS key FROM team_details) k ON r.team_id = k.key
)
SELECT table_name, column_name, target, CAST(rows AS BIGINT) AS rows, CAST(null_refs AS BIGINT) AS null_refs,
       CAST(orphan_refs AS BIGINT) AS orphan_refs, CAST(distinct_orphans AS BIGINT) AS distinct_orphans
FROM c
