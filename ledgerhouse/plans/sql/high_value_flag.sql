SELECT transaction_id, amount, is_high_value FROM stg_transactions
