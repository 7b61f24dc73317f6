-- Each null text cell of the profiles with its column's most frequent value (ties to the smallest).
WITH modes AS (
  SELECT 'player_slug' AS column_name, (SELECT player_slug FROM player_profiles WHERE player_slug IS NOT NULL GROUP BY player_slug ORDER BY count(*) DESC, player_slug LIMIT 1) AS value
  UNION ALL
  SELECT 'player_name' AS column_name, (SELECT player_name FROM player_profiles WHERE player_name IS NOT NULL GROUP BY player_name ORDER BY count(*) DESC, player_name LIMIT 1) AS value
  UNION ALL
  SELECT 'player_image_url' AS column_name, (SELECT player_image_url FROM player_profiles WHERE player_image_url IS NOT NULL GROUP BY player_image_url ORDER BY count(*) DESC, player_image_url LIMIT 1) AS value
  UNION ALL
  SELECT 'name_in_home_country' AS column_name, (SELECT name_in_home_country FROM player_profiles WHERE name_in_home_country IS NOT NULL GROUP BY name_in_home_country ORDER BY count(*) DESC, name_in_home_country LIMIT 1) AS value
  UNION ALL
  SELECT 'place_of_birth' AS column_name, (SELECT place_of_birth FROM player_profiles WHERE place_of_birth IS NOT NULL GROUP BY place_of_birth ORDER BY count(*) DESC, place_of_birth LIMIT 1) AS value
  UNION ALL
  SELECT 'country_of_birth' AS column_name, (SELECT country_of_birth FROM player_profiles WHERE country_of_birth IS NOT NULL GROUP BY country_of_birth ORDER BY count(*) DESC, country_of_birth LIMIT 1) AS value
  UNION ALL
  SELECT 'citizenship' AS column_name, (SELECT citizenship FROM player_profiles WHERE citizenship IS NOT NULL GROUP BY citizenship ORDER BY count(*) DESC, citizenship LIMIT 1) AS value
  UNION ALL
  SELECT 'position' AS column_name, (SELECT position FROM player_profiles WHERE position IS NOT NULL GROUP BY position ORDER BY count(*) DESC, position LIMIT 1) AS value
  UNION ALL
  SELECT 'main_position' AS column_name, (SELECT main_position FROM player_profiles WHERE main_position IS NOT NULL GROUP BY main_position ORDER BY count(*) DESC, main_position LIMIT 1) AS value
  UNION ALL
  SELECT 'foot' AS column_name, (SELECT foot FROM player_profiles WHERE foot IS NOT NULL GROUP BY foot ORDER BY count(*) DESC, foot LIMIT 1) AS value
  UNION ALL
  SELECT 'current_club_name' AS column_name, (SELECT current_club_name FROM player_profiles WHERE current_club_name IS NOT NULL GROUP BY current_club_name ORDER BY count(*) DESC, current_club_name LIMIT 1) AS value
  UNION ALL
  SELECT 'contract_option' AS column_name, (SELECT contract_option FROM player_profiles WHERE contract_option IS NOT NULL GROUP BY contract_option ORDER BY count(*) DESC, contract_option LIMIT 1) AS value
  UNION ALL
  SELECT 'player_agent_name' AS column_name, (SELECT player_agent_name FROM player_profiles WHERE player_agent_name IS NOT NULL GROUP BY player_agent_name ORDER BY count(*) DESC, player_agent_name LIMIT 1) AS value
  UNION ALL
  SELECT 'outfitter' AS column_name, (SELECT outfitter FROM player_profiles WHERE outfitter IS NOT NULL GROUP BY outfitter ORDER BY count(*) DESC, outfitter LIMIT 1) AS value
  UNION ALL
  SELECT 'second_club_name' AS column_name, (SELECT second_club_name FROM player_profiles WHERE second_club_name IS NOT NULL GROUP BY second_club_name ORDER BY count(*) DESC, second_club_name LIMIT 1) AS value
  UNION ALL
  SELECT 'fourth_club_url' AS column_name, (SELECT fourth_club_url FROM player_profiles WHERE fourth_club_url IS NOT NULL GROUP BY fourth_club_url ORDER BY count(*) DESC, fourth_club_url LIMIT 1) AS value
  UNION ALL
  SELECT 'social_media_url' AS column_name, (SELECT social_media_url FROM player_profiles WHERE social_media_url IS NOT NULL GROUP BY social_media_url ORDER BY count(*) DESC, social_media_url LIMIT 1) AS value
), holes AS (
  SELECT player_id, 'player_slug' AS column_name FROM player_profiles WHERE player_slug IS NULL
  UNION ALL
  SELECT player_id, 'player_name' AS column_name FROM player_profiles WHERE player_name IS NULL
  UNION ALL
  SELECT player_id, 'player_image_url' AS column_name FROM player_profiles WHERE player_image_url IS NULL
  UNION ALL
  SELECT player_id, 'name_in_home_country' AS column_name FROM player_profiles WHERE name_in_home_country IS NULL
  UNION ALL
  SELECT player_id, 'place_of_birth' AS column_name FROM player_profiles WHERE place_of_birth IS NULL
  UNION ALL
  SELECT player_id, 'country_of_birth' AS column_name FROM player_profiles WHERE country_of_birth IS NULL
  UNION ALL
  SELECT player_id, 'citizenship' AS column_name FROM player_profiles WHERE citizenship IS NULL
  UNION ALL
  SELECT player_id, 'position' AS column_name FROM player_profiles WHERE position IS NULL
  UNION ALL
  SELECT player_id, 'main_position' AS column_name FROM player_profiles WHERE main_position IS NULL
  UNION ALL
  SELECT player_id, 'foot' AS column_name FROM player_profiles WHERE foot IS NULL
  UNION ALL
  SELECT player_id, 'current_club_name' AS column_name FROM player_profiles WHERE current_club_name IS NULL
  UNION ALL
  SELECT player_id, 'contract_option' AS column_name FROM player_profiles WHERE contract_option IS NULL
  UNION ALL
  SELECT player_id, 'player_agent_name' AS column_name FROM player_profiles WHERE player_agent_name IS NULL
  UNION ALL
  SELECT player_id, 'outfitter' AS column_name FROM player_profiles WHERE outfitter IS NULL
  UNION ALL
  SELECT player_id, 'second_club_name' AS column_name FROM player_profiles WHERE second_club_name IS NULL
  UNION ALL
  SELECT player_id, 'fourth_club_url' AS column_name FROM player_profiles WHERE fourth_club_url IS NULL
  UNION ALL
  SELECT player_id, 'social_media_url' AS column_name FROM player_profiles WHERE social_media_url IS NULL
)
SELECT h.player_id, h.column_name, m.value
FROM holes h JOIN modes m ON m.column_name = h.column_name
WHERE m.value IS NOT NULL
