WITH quotes AS (
    SELECT DISTINCT ON (currency_from, rate_date) currency_from, rate_date, rate
    FROM stg_exchange_rates WHERE currency_to = 'UAH' AND rate IS NOT NULL
    ORDER BY rate_id DESC NULLS LAST, rate DESC
)
SELECT transaction_id, account_id, transaction_date, currency, amount_abs, rate_date, rate,
       (amount_abs * rate::DECIMAL(19,6))::DECIMAL(26,8) AS amount_uah_on_day, amount_uah,
       (amount_uah - amount_uah_on_day)::DECIMAL(26,8) AS revaluation_uah
FROM valued_transactions ASOF LEFT JOIN quotes ON currency = currency_from AND transaction_date >= rate_date
WHERE currency <> 'UAH'
