-- The latest transfer season from 2015 to 2026, the second-largest (or latest minus one) and the count.
WITH s AS (
  SELECT DISTINCT CAST(year(transfer_date) + CASE WHEN month(transfer_date) = 1 THEN 0 ELSE 1 END AS INTEGER) AS season
  FROM transfer_history WHERE transfer_date IS NOT NULL
), k AS (SELECT season FROM s WHERE season BETWEEN 2015 AND 2026)
SELECT CAST(max(season) AS INTEGER) AS target_season,
       CAST(coalesce(max(season) FILTER (WHERE season < (SELECT max(season) FROM k)),
                     max(season) - 1) AS INTEGER) AS cutoff_season,
       CAST(count(*) AS INTEGER) AS seasons
FROM k
