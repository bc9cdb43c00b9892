SELECT t.*, (amount_abs * coalesce(factor, 1))::DECIMAL(26,8) AS amount_uah
FROM stg_transactions t LEFT JOIN conversion_rates ON code = currency
