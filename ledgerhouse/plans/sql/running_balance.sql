SELECT transaction_id, account_id, transaction_timestamp, amount, running_balance_uah FROM fact_transactions
