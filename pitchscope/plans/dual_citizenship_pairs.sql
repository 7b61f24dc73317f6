-- Players with a national-team match, counted per unordered pair of their distinct citizenships.
WITH eligible AS (
  SELECT DISTINCT player_id FROM player_national_performances WHERE matches > 0
), lists AS (
  SELECT p.player_id,
         list_distinct(list_filter(list_transform(string_split(p.citizenship, '  '),
                                                  lambda x: trim(x)), lambda x: x <> '')) AS c
  FROM player_profiles p JOIN eligible e ON p.player_id = e.player_id
  WHERE p.citizenship IS NOT NULL
), items AS (
  SELECT player_id, unnest(c) AS country FROM lists
)
SELECT a.country AS country_a, b.country AS country_b, CAST(count(*) AS BIGINT) AS players
FROM items a JOIN items b ON a.player_id = b.player_id AND a.country < b.country
GROUP BY 1, 2
