SELECT * FROM raw_fraud_alerts
WHERE alert_date > (SELECT coalesce(max(alert_date), '-infinity') FROM alerts_at_cutoff)
   OR NOT EXISTS (FROM alerts_at_cutoff)
