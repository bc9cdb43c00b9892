SELECT alert_type, risk_level, count(*) AS alert_count, count(is_confirmed_fraud) AS decided_count,
       count(*) FILTER (is_confirmed_fraud) AS confirmed_count, confirmed_count / nullif(decided_count, 0) AS hit_rate,
       coalesce(sum(loss_amount) FILTER (is_confirmed_fraud), 0) AS confirmed_loss_uah,
       median(days_to_alert) AS median_days_to_alert
FROM fact_fraud_events GROUP BY 1, 2
