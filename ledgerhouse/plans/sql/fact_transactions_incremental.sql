WITH stored AS (SELECT count(*) AS row_count, max(transaction_date) AS latest FROM transaction_fact_at_cutoff),
batch AS (
    SELECT * FROM fact_transactions
    WHERE transaction_date > (SELECT coalesce(latest, '-infinity') FROM stored) OR (SELECT row_count = 0 FROM stored)
)
SELECT * FROM transaction_fact_at_cutoff ANTI JOIN batch USING (transaction_id)
UNION ALL SELECT * FROM batch
