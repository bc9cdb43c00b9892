SELECT date_trunc('month', alert_date)::DATE AS month,
       sum(if(is_confirmed_fraud, loss_amount, NULL)) AS confirmed_fraud_losses_uah,
       count(*) FILTER (is_confirmed_fraud) AS confirmed_fraud_count, count(*) AS total_fraud_alerts
FROM stg_fraud_alerts GROUP BY ALL
