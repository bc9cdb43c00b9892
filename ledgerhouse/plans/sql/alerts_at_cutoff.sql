SELECT * FROM raw_fraud_alerts WHERE received_date <= DATE '2024-11-30'
