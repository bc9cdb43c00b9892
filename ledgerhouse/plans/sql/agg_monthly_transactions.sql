SELECT date_trunc('month', transaction_date)::DATE AS month, count(*) AS transaction_count,
       sum(if(amount < 0, amount_uah, NULL)) AS total_spend_uah,
       sum(if(amount > 0, amount_uah, NULL)) AS total_inflow_uah,
       count(DISTINCT customer_id) AS active_customers, count(*) FILTER (is_flagged) AS flagged_transactions
FROM fact_transactions WHERE status = 'Completed' GROUP BY ALL
