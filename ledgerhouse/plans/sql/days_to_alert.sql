SELECT alert_id, transaction_date, alert_date, days_to_alert FROM fact_fraud_events
