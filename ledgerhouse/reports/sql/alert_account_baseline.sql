SELECT alert_id, alert.account_id, alert_date, count(amount) AS debit_count,
       count(DISTINCT transaction_date) AS active_days, coalesce(sum(amount_uah), 0) AS spend_uah,
       avg(amount_uah) AS avg_debit_uah, max(amount_uah) AS max_debit_uah
FROM (SELECT DISTINCT alert_id, account_id, alert_date FROM stg_fraud_alerts) alert
LEFT JOIN (FROM unique_transactions WHERE status = 'Completed' AND amount < 0) debit
       ON debit.account_id = alert.account_id AND transaction_date BETWEEN alert_date - 30 AND alert_date - 1
GROUP BY ALL
