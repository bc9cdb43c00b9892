SELECT transaction_id, account_id, transaction_timestamp, txn_recency_rank FROM fact_transactions
