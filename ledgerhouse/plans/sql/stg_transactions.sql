WITH spelled AS (
    SELECT transaction_id, account_id, transaction_date,
           nullif(regexp_extract(transaction_time, '^ *((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1), '')
               AS transaction_time,
           amount, upper(currency) AS currency, title_case(transaction_type) AS transaction_type,
           title_case(merchant_category) AS merchant_category, title_case(merchant_name) AS merchant_name,
           title_case(city) AS city, upper(country) AS country, title_case(channel) AS channel,
           title_case(status) AS status, is_flagged
    FROM raw_transactions
)
SELECT *, transaction_date + transaction_time::TIME AS transaction_timestamp, abs(amount) AS amount_abs,
       CASE WHEN amount < 0 THEN 'debit' WHEN amount > 0 THEN 'credit' ELSE 'zero' END AS transaction_direction,
       isodow(transaction_date) > 5 IS TRUE AS is_weekend, amount_abs > 1000 IS TRUE AS is_high_value
FROM spelled
