-- One current row per move: the latest revision (scrape time, then fields, nulls lowest) and its distinct revision count.
WITH d AS (SELECT DISTINCT * FROM transfer_history),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY player_id, transfer_date, from_team_id, to_team_id
                            ORDER BY scraped_at DESC, transfer_fee DESC NULLS LAST,
                                     value_at_transfer DESC NULLS LAST, season_name DESC NULLS LAST,
                                     transfer_type DESC NULLS LAST, to_team_name DESC NULLS LAST,
                                     from_team_name DESC NULLS LAST) AS r,
         count(*) OVER (PARTITION BY player_id, transfer_date, from_team_id, to_team_id) AS n
  FROM d
)
SELECT player_id, season_name, transfer_date, from_team_id, from_team_name, to_team_id, to_team_name,
       transfer_type, value_at_transfer, transfer_fee, scraped_at, CAST(n AS BIGINT) AS revision_count
FROM ranked WHERE r = 1
