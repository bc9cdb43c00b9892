SELECT transaction_id, customer_id, transaction_date, transaction_direction, amount_uah
FROM fact_transactions WHERE status = 'Completed'
