SELECT line_id, fields[1] AS rate_id, try_cast(fields[2] AS DATE) AS rate_date, fields[3] AS currency_from,
       fields[4] AS currency_to, try_cast(fields[5] AS DECIMAL(18,6)) AS rate
FROM checked_lines WHERE feed = 'exchange_rates' AND reason IS NULL
