-- Twenty equal-width bins of market value at transfer, empty bins included.
WITH v AS (SELECT value_at_transfer AS x FROM transfer_history WHERE value_at_transfer IS NOT NULL AND NOT isnan(value_at_transfer)),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM v),
b AS (
  SELECT CASE WHEN r.hi = r.lo THEN 1
              ELSE least(greatest(CAST(floor((v.x - r.lo) / r.w) AS INTEGER) + 1, 1), 20) END AS bin
  FROM v, r
),
counts AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
bins AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(20))
SELECT bins.bin, r.lo + (bins.bin - 1) * r.w AS lower, r.lo + bins.bin * r.w AS upper,
       CAST(coalesce(counts.n, 0) AS BIGINT) AS rows
FROM bins CROSS JOIN r LEFT JOIN counts ON counts.bin = bins.bin
WHERE r.lo IS NOT NULL
