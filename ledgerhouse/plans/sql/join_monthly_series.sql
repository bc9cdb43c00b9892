-- A series keeps a row of its own unless its month has completed transactions.
WITH stacked AS (
    SELECT *, 'transactions' AS series FROM agg_monthly_transactions
    UNION ALL BY NAME SELECT *, 'interest' AS series FROM agg_monthly_interest
    UNION ALL BY NAME SELECT *, 'fraud' AS series FROM agg_monthly_fraud
), assigned AS (
    SELECT * REPLACE (if(month IN (SELECT month FROM agg_monthly_transactions), 'shared', series) AS series)
    FROM stacked
)
SELECT month, coalesce(max(COLUMNS(* EXCLUDE (month, series))), 0) FROM assigned GROUP BY month, series
