WITH debits AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month, coalesce(status = 'Completed', false) AS is_completed,
           amount_uah, (SELECT count(*) FROM stg_customers c WHERE c.customer_id = fact.customer_id)::INTEGER AS weight
    FROM fact_transactions fact WHERE transaction_direction = 'debit'
)
SELECT month, is_completed, ['unknown', 'single', 'repeated'][1 + least(weight, 2)] AS owner_state,
       count(*) AS debit_rows, sum(if(is_completed, amount_uah, 0)) AS monthly_mart_uah,
       sum(amount_uah * weight) AS customer_mart_uah, customer_mart_uah - monthly_mart_uah AS difference_uah
FROM debits GROUP BY 1, 2, 3
