WITH payments AS (
    SELECT account_id, merchant_name, currency, amount_abs, date_trunc('month', transaction_date)::DATE AS month,
           month - to_months(dense_rank() OVER (PARTITION BY account_id, merchant_name, currency, amount_abs
                                                ORDER BY month)::INTEGER) AS run
    FROM unique_transactions
    WHERE status = 'Completed' AND amount < 0 AND merchant_name <> ''
      AND account_id IS NOT NULL AND currency IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT account_id, merchant_name, currency, amount_abs, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT month) AS month_count, count(*) AS payment_count
FROM payments GROUP BY 1, 2, 3, 4, run HAVING month_count >= 3
