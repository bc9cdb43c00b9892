WITH batch AS (SELECT * FROM stg_fraud_alerts{raw_fraud_alerts: alerts_after_latest})
SELECT * FROM stg_fraud_alerts{raw_fraud_alerts: alerts_at_cutoff} old
ANTI JOIN batch ON batch.alert_id = old.alert_id AND old.alert_date >= DATE '2025-01-01' - 90
UNION ALL SELECT * FROM batch
