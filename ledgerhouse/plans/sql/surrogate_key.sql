SELECT alert_id, transaction_id,
       md5(coalesce(alert_id, 'NULL') || '||' || coalesce(transaction_id, 'NULL')) AS event_id
FROM stg_fraud_alerts
