SELECT transaction_id, amount, amount_abs, transaction_direction FROM stg_transactions
