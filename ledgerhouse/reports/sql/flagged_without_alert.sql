SELECT transaction_id, account_id, transaction_date, channel, status, amount_uah,
       DATE '2025-01-01' - transaction_date AS days_waiting
FROM unique_transactions ANTI JOIN raw_fraud_alerts USING (transaction_id) WHERE is_flagged
