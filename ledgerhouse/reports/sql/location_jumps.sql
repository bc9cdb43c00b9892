WITH uses AS (
    SELECT DISTINCT account_id, transaction_id, transaction_timestamp, city
    FROM stg_transactions WHERE channel IN ('Pos', 'Atm') AND city <> ''
)
SELECT *, lag(transaction_id) OVER card AS previous_transaction_id, lag(city) OVER card AS previous_city,
       date_diff('second', lag(transaction_timestamp) OVER card, transaction_timestamp) AS gap_seconds
FROM uses WHERE COLUMNS(*) IS NOT NULL
WINDOW card AS (PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id, city)
QUALIFY city <> previous_city AND gap_seconds <= 3600
