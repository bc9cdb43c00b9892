SELECT * REPLACE (upper(currency_from) AS currency_from, upper(currency_to) AS currency_to) FROM raw_exchange_rates
