WITH versions(table_name, id, content) AS (
    SELECT 'raw_customers', customer_id, to_json(r) FROM raw_customers r
    UNION ALL SELECT 'raw_accounts', account_id, to_json(r) FROM raw_accounts r
    UNION ALL SELECT 'raw_exchange_rates', rate_id, to_json(r) FROM raw_exchange_rates r
    UNION ALL SELECT 'raw_loan_applications', application_id, to_json(r) FROM raw_loan_applications r
    UNION ALL SELECT 'raw_transactions', transaction_id, to_json(r)
    FROM (SELECT * EXCLUDE (received_date) FROM raw_transactions) r
    UNION ALL SELECT 'raw_fraud_alerts', alert_id, to_json(r)
    FROM (SELECT * EXCLUDE (received_date) FROM raw_fraud_alerts) r
    UNION ALL SELECT 'raw_loan_repayments', repayment_id, to_json(r)
    FROM (SELECT * EXCLUDE (received_date) FROM raw_loan_repayments) r
), ids AS (
    SELECT table_name, id, count(*) AS copies, count(DISTINCT content) AS contents
    FROM versions WHERE id IS NOT NULL GROUP BY ALL
)
SELECT view_name AS table_name, row_count, (row_count - coalesce(sum(copies), 0))::BIGINT AS null_key_rows,
       count(id) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (contents > 1) AS conflicting_keys, coalesce(max(copies), 0) AS max_rows_per_key,
       distinct_keys = row_count AS passed
FROM raw_views LEFT JOIN ids ON ids.table_name = view_name
GROUP BY view_name, row_count
