WITH orphans(table_name, column_name, missing_value) AS (
    SELECT 'raw_accounts', 'customer_id', customer_id FROM raw_accounts ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'raw_loan_applications', 'customer_id', customer_id
    FROM raw_loan_applications ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'raw_transactions', 'account_id', account_id
    FROM raw_transactions ANTI JOIN raw_accounts USING (account_id)
    UNION ALL SELECT 'raw_fraud_alerts', 'account_id', account_id
    FROM raw_fraud_alerts ANTI JOIN raw_accounts USING (account_id)
    UNION ALL SELECT 'raw_fraud_alerts', 'transaction_id', transaction_id
    FROM raw_fraud_alerts ANTI JOIN raw_transactions USING (transaction_id)
    UNION ALL SELECT 'raw_loan_repayments', 'application_id', application_id
    FROM raw_loan_repayments ANTI JOIN raw_loan_applications USING (application_id)
    UNION ALL SELECT 'raw_transactions', 'currency', currency
    FROM stg_transactions ANTI JOIN conversion_rates ON code = currency WHERE currency IS DISTINCT FROM 'UAH'
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
