SELECT alert_id, account_id, transaction_amount_uah, amount_vs_account_avg FROM fact_fraud_events
