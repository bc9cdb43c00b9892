SELECT * FROM fact_fraud_events{raw_fraud_alerts: alerts_at_cutoff}
