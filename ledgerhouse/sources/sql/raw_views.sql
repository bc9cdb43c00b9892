SELECT 'raw_customers' AS view_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'raw_accounts', count(*) FROM raw_accounts
UNION ALL SELECT 'raw_transactions', count(*) FROM raw_transactions
UNION ALL SELECT 'raw_exchange_rates', count(*) FROM raw_exchange_rates
UNION ALL SELECT 'raw_fraud_alerts', count(*) FROM raw_fraud_alerts
UNION ALL SELECT 'raw_loan_applications', count(*) FROM raw_loan_applications
UNION ALL SELECT 'raw_loan_repayments', count(*) FROM raw_loan_repayments
