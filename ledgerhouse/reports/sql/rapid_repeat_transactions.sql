WITH debits AS (
    SELECT *, transaction_timestamp - lag(transaction_timestamp) OVER (
                  PARTITION BY account_id, currency, amount_abs ORDER BY transaction_timestamp) AS pause
    FROM unique_transactions
    WHERE amount < 0 AND account_id IS NOT NULL AND currency IS NOT NULL AND transaction_timestamp IS NOT NULL
), bursts AS (
    SELECT *, count(*) FILTER (epoch(pause) > 300) OVER (
                  PARTITION BY account_id, currency, amount_abs ORDER BY transaction_timestamp) AS burst
    FROM debits
)
SELECT account_id, currency, amount_abs, min(transaction_timestamp) AS first_at, max(transaction_timestamp) AS last_at,
       count(*) AS attempt_count, count(*) FILTER (status = 'Declined') AS declined_count,
       count(*) FILTER (is_flagged) AS flagged_count
FROM bursts GROUP BY 1, 2, 3, burst HAVING count(DISTINCT transaction_id) > 1
