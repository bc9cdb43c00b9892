SELECT DISTINCT ON (currency_from, currency_to) currency_from, currency_to, rate_date, rate_id, rate
FROM stg_exchange_rates
ORDER BY rate_date DESC NULLS LAST, rate_id DESC NULLS LAST, rate DESC NULLS LAST
