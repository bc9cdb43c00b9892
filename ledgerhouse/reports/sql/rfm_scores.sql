WITH spenders AS (
    SELECT customer_id, DATE '2025-01-01' - max(transaction_date) AS recency_days, count(*) AS frequency,
           sum(amount_uah) AS monetary_uah
    FROM fact_transactions
    WHERE status = 'Completed' AND amount < 0 AND customer_id IS NOT NULL AND transaction_date < DATE '2025-01-01'
    GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary_uah) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM spenders
