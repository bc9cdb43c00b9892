SELECT md5(coalesce(alert_id, 'NULL') || '||' || coalesce(alert.transaction_id, 'NULL')) AS event_id,
       alert_id, alert.transaction_id, alert.account_id, owner.* EXCLUDE (account_id, customer_region),
       alert_date, alert_type, risk_score,
       -- The published risk levels.
       CASE WHEN risk_score >= 80 THEN 'High' WHEN risk_score >= 50 THEN 'Medium' WHEN risk_score >= 20 THEN 'Low'
            ELSE 'Minimal' END AS risk_level,
       investigation_status, is_confirmed_fraud, fraud_type, loss_amount,
       transaction_date, amount_uah AS transaction_amount_uah, merchant_category, channel,
       date_diff('day', transaction_date, alert_date) AS days_to_alert,
       (amount_uah * count(amount_uah) OVER same_account - sum(amount_uah) OVER same_account)
           / count(amount_uah) OVER same_account AS amount_vs_account_avg
FROM stg_fraud_alerts alert
LEFT JOIN account_owners owner ON owner.account_id = alert.account_id
LEFT JOIN fact_transactions fact ON fact.transaction_id = alert.transaction_id
WINDOW same_account AS (PARTITION BY alert.account_id)
