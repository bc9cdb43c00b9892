WITH members AS (
    SELECT customer_id, date_trunc('month', min(registration_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM members JOIN stg_accounts USING (customer_id) JOIN stg_transactions USING (account_id)
WHERE status = 'Completed' AND transaction_date >= cohort_month
GROUP BY 1, 2, 3
