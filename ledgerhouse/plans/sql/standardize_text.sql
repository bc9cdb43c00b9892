SELECT transaction_id, transaction_type, merchant_category, merchant_name, city, channel, status FROM stg_transactions
