WITH batch AS (SELECT * FROM fact_fraud_events{raw_fraud_alerts: alerts_after_latest})
SELECT * FROM fraud_fact_at_cutoff old
ANTI JOIN batch ON batch.event_id = old.event_id AND old.alert_date >= DATE '2025-01-01' - 90
UNION ALL SELECT * FROM batch
