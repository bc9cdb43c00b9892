SELECT transaction_id, currency, amount_abs, amount_uah FROM valued_transactions
