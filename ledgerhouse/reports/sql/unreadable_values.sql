SELECT 'credit_score' AS column_name, credit_score AS raw_value, count(*) AS row_count
FROM raw_customers WHERE NOT regexp_full_match(credit_score, ' *[+-]?\d{1,9}(\.\d+)? *') GROUP BY ALL
UNION ALL
SELECT 'transaction_time', transaction_time, count(*)
FROM raw_transactions WHERE NOT regexp_full_match(transaction_time, ' *([01]\d|2[0-3]):[0-5]\d:[0-5]\d *') GROUP BY ALL
