SELECT transaction_id, transaction_date, transaction_time, transaction_timestamp FROM stg_transactions
