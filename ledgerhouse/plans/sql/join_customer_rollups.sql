WITH joined AS (
    SELECT * FROM (SELECT customer_id FROM stg_customers)
    LEFT JOIN agg_customer_accounts USING (customer_id) LEFT JOIN agg_customer_transactions USING (customer_id)
    LEFT JOIN agg_customer_fraud USING (customer_id) LEFT JOIN agg_customer_loans USING (customer_id)
)
SELECT customer_id, coalesce(COLUMNS('accounts|balance|limit|transactions|spend'), 0), last_transaction_date,
       coalesce(COLUMNS('flagged|fraud'), 0), coalesce(max_risk_score, 0.00) AS max_risk_score,
       coalesce(COLUMNS('loan'), 0)
FROM joined
