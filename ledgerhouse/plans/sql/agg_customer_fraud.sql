SELECT customer_id, count(*) AS total_fraud_alerts, count(*) FILTER (is_confirmed_fraud) AS confirmed_fraud_count,
       sum(loss_amount) AS total_fraud_loss_uah, max(risk_score) AS max_risk_score
FROM fact_fraud_events GROUP BY ALL
