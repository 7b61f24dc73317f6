-- Each player's citizenship text split on two spaces into a trimmed, distinct, sorted list.
WITH l AS (
  SELECT player_id,
         list_sort(list_distinct(list_filter(list_transform(string_split(citizenship, '  '),
                                                            lambda x: trim(x)), lambda x: x <> ''))) AS citizenships
  FROM player_profiles WHERE citizenship IS NOT NULL
)
SELECT player_id, citizenships, CAST(len(citizenships) AS INTEGER) AS count FROM l
