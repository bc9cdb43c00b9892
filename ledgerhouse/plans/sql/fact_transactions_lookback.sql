WITH settled AS (SELECT max(transaction_date) - 7 AS day FROM transaction_fact_at_cutoff),
batch AS (SELECT * FROM fact_transactions WHERE transaction_date > (FROM settled) OR (FROM settled) IS NULL)
SELECT * FROM transaction_fact_at_cutoff ANTI JOIN batch USING (transaction_id)
WHERE coalesce(transaction_date, '-infinity') <= (FROM settled)
UNION ALL SELECT * FROM batch
