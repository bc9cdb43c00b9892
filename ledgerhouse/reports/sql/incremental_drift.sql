WITH counted(kind, day) AS (
    SELECT 'stored', transaction_date FROM fact_transactions_incremental
    UNION ALL SELECT 'full', transaction_date FROM fact_transactions
    UNION ALL SELECT 'equal', transaction_date
    FROM (FROM fact_transactions INTERSECT ALL FROM fact_transactions_incremental)
    UNION ALL SELECT 'missing', transaction_date FROM (
        SELECT * EXCLUDE (running_balance_uah, txn_recency_rank) FROM fact_transactions
        EXCEPT ALL SELECT * EXCLUDE (running_balance_uah, txn_recency_rank) FROM fact_transactions_incremental)
)
SELECT date_trunc('month', day)::DATE AS month, count(*) FILTER (kind = 'stored') AS stored_rows,
       count(*) FILTER (kind = 'full') AS full_rows, count(*) FILTER (kind = 'equal') AS equal_rows,
       full_rows - equal_rows - count(*) FILTER (kind = 'missing') AS stale_rows,
       count(*) FILTER (kind = 'missing') AS missing_rows
FROM counted GROUP BY month
