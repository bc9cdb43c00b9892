SELECT alert_id, transaction_id, account_id, alert_date, title_case(alert_type) AS alert_type, risk_score,
       title_case(investigation_status) AS investigation_status, is_confirmed_fraud,
       title_case(fraud_type) AS fraud_type, loss_amount
FROM raw_fraud_alerts
