-- Per current club: registered players, players with a valuation, summed (0 when none) and mean
-- latest market value, with the smallest whitespace-normalized listing name.
WITH lv AS (
  SELECT player_id, value FROM (
    SELECT player_id, value,
           row_number() OVER (PARTITION BY player_id ORDER BY date_unix DESC, value DESC) AS r
    FROM player_market_value
    WHERE player_id IS NOT NULL AND date_unix IS NOT NULL AND value IS NOT NULL)
  WHERE r = 1
), names AS (
  SELECT club_id, min(name) AS club_name FROM (
    SELECT club_id, trim(regexp_replace(club_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS name
    FROM team_details WHERE club_id IS NOT NULL AND club_name IS NOT NULL)
  WHERE name <> '' GROUP BY 1
), c AS (
  SELECT p.current_club_id AS club_id, count(*) AS players, count(lv.value) AS valued_players,
         CAST(coalesce(sum(lv.value), 0) AS DOUBLE) AS squad_value, avg(lv.value) AS mean_value
  FROM player_profiles p LEFT JOIN lv ON lv.player_id = p.player_id
  WHERE p.current_club_id IS NOT NULL
  GROUP BY 1
)
SELECT c.club_id, names.club_name, c.players, c.valued_players, c.squad_value, c.mean_value
FROM c LEFT JOIN names ON names.club_id = c.club_id
