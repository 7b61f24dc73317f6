-- Pearson correlation of the digit-scraped fee and the market value at transfer.
WITH v AS (
  SELECT TRY_CAST(NULLIF(regexp_replace(transfer_fee, '[^0-9.+\-]', '', 'g'), '') AS DOUBLE) AS fee,
         CASE WHEN isnan(value_at_transfer) THEN NULL ELSE value_at_transfer END AS val
  FROM transfer_history
), b AS (SELECT * FROM v WHERE fee IS NOT NULL AND val IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(fee) > 0 AND var_pop(val) > 0 THEN corr(fee, val) END AS correlation
FROM b
