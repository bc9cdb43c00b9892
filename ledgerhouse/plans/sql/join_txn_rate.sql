SELECT transaction_id, currency,
       (SELECT rate FROM latest_rates WHERE currency_from = currency AND currency_to = 'UAH') AS rate
FROM stg_transactions
