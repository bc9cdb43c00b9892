SELECT transaction_id, transaction_date, is_weekend FROM stg_transactions
