SELECT transaction_id, account_id, customer_id, customer_name, customer_segment, customer_region FROM fact_transactions
