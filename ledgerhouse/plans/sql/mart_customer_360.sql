SELECT c.customer_id, customer_name, customer_segment, city, region, credit_score, is_active, age_years,
       registration_date, days_since_registration, total_accounts, total_balance_uah, total_credit_limit,
       total_transactions, lifetime_spend_uah, last_transaction_date,
       DATE '2025-01-01' - last_transaction_date AS days_since_last_txn, flagged_txn_count, total_fraud_alerts,
       confirmed_fraud_count, total_fraud_loss_uah, max_risk_score, approved_loans, total_loan_amount_uah,
       -- The published churn risks.
       CASE WHEN days_since_last_txn > 180 THEN 'High' WHEN days_since_last_txn > 90 THEN 'Medium'
            WHEN days_since_last_txn > 30 THEN 'Low' ELSE 'Active' END AS churn_risk,
       rank() OVER (ORDER BY lifetime_spend_uah DESC) AS spend_rank,
       rank() OVER (PARTITION BY customer_segment ORDER BY lifetime_spend_uah DESC) AS spend_rank_in_segment
FROM named_customers c
JOIN (SELECT DISTINCT * FROM join_customer_rollups) totals ON totals.customer_id IS NOT DISTINCT FROM c.customer_id
