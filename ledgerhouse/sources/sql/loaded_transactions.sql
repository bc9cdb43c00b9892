SELECT line_id, fields[1] AS transaction_id, fields[2] AS account_id, try_cast(fields[3] AS DATE) AS transaction_date,
       fields[4] AS transaction_time, try_cast(fields[5] AS DECIMAL(18,2)) AS amount, fields[6] AS currency,
       fields[7] AS transaction_type, fields[8] AS merchant_category, fields[9] AS merchant_name, fields[10] AS city,
       fields[11] AS country, fields[12] AS channel, fields[13] AS status,
       try_cast(fields[14] AS BOOLEAN) AS is_flagged
FROM checked_lines WHERE feed = 'transactions' AND reason IS NULL
