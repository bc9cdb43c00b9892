SELECT month, transaction_count, total_fraud_alerts FROM mart_monthly_revenue
ORDER BY month NULLS LAST, total_fraud_alerts, transaction_count
