-- Players whose contract ends within twelve months of the latest scrape, with their club's totals.
WITH today AS (
  SELECT CAST(max(scraped_at) AS DATE) AS d FROM transfer_history
), latest AS (
  SELECT player_id, value FROM (
    SELECT player_id, value,
           row_number() OVER (PARTITION BY player_id ORDER BY date_unix DESC NULLS LAST, value DESC) AS r
    FROM player_market_value WHERE player_id IS NOT NULL AND value IS NOT NULL)
  WHERE r = 1
), due AS (
  SELECT p.player_id, p.player_name, p.current_club_id AS club_id,
         nullif(trim(regexp_replace(p.current_club_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')), '') AS club_name,
         nullif(trim(regexp_replace(p.player_agent_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')), '') AS agent_name,
         p.contract_expires, latest.value AS market_value
  FROM player_profiles p CROSS JOIN today LEFT JOIN latest ON latest.player_id = p.player_id
  WHERE p.contract_expires BETWEEN today.d AND today.d + INTERVAL 12 MONTH
)
SELECT *, count(*) OVER (PARTITION BY club_id) AS club_players,
       CAST(coalesce(sum(market_value) OVER (PARTITION BY club_id), 0) AS DOUBLE) AS club_value
FROM due
