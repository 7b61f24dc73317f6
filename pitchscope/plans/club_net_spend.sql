-- Per club and season: positive euro fees (scale letter applied) paid as destination and received as
-- origin, over the latest revision of each dated move.
WITH ranked AS (
  SELECT player_id, transfer_date, from_team_id, to_team_id, transfer_fee,
         row_number() OVER (PARTITION BY player_id, transfer_date, from_team_id, to_team_id
                            ORDER BY scraped_at DESC NULLS LAST, transfer_fee DESC NULLS LAST,
                                     value_at_transfer DESC NULLS LAST, season_name DESC NULLS LAST,
                                     transfer_type DESC NULLS LAST, to_team_name DESC NULLS LAST,
                                     from_team_name DESC NULLS LAST) AS r
  FROM transfer_history WHERE transfer_date IS NOT NULL
), m AS (
  SELECT *,
         year(transfer_date) + CASE WHEN month(transfer_date) = 1 THEN 0 ELSE 1 END AS season_year,
         CASE WHEN regexp_extract(transfer_fee, '€\s*([0-9]+(\.[0-9]+)?)', 1) <> '' THEN
           CAST(regexp_extract(transfer_fee, '€\s*([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) *
           CASE lower(regexp_extract(transfer_fee, '€\s*[0-9]+(\.[0-9]+)?\s*(bn|m|k)?', 2))
             WHEN 'bn' THEN 1e9 WHEN 'm' THEN 1e6 WHEN 'k' THEN 1e3 ELSE 1 END
         END AS fee_eur
  FROM ranked WHERE r = 1
), legs AS (
  SELECT to_team_id AS club_id, season_year, fee_eur AS paid, 0.0 AS received
  FROM m WHERE fee_eur > 0 AND season_year <= 2026
  UNION ALL
  SELECT from_team_id AS club_id, season_year, 0.0 AS paid, fee_eur AS received
  FROM m WHERE fee_eur > 0 AND season_year <= 2026
)
SELECT club_id, CAST(season_year AS INTEGER) AS season_year,
       CAST(sum(paid) AS DOUBLE) AS fees_paid, CAST(sum(received) AS DOUBLE) AS fees_received,
       CAST(sum(paid) - sum(received) AS DOUBLE) AS net_spend,
       count(*) FILTER (WHERE paid > 0) AS paid_moves, count(*) FILTER (WHERE received > 0) AS sold_moves
FROM legs WHERE club_id IS NOT NULL
GROUP BY 1, 2
