SELECT alert_id, transaction_id, customer_id, customer_name, transaction_date, transaction_amount_uah
FROM fact_fraud_events
