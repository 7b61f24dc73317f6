-- Every move with its fee text scraped to a number (digits, '.', '+' and '-' kept).
SELECT player_id, transfer_date, from_team_id, to_team_id, scraped_at, transfer_fee,
       TRY_CAST(NULLIF(regexp_replace(transfer_fee, '[^0-9.+\-]', '', 'g'), '') AS DOUBLE) AS fee_amount
FROM transfer_history
