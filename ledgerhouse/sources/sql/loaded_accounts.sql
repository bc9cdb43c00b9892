SELECT line_id, fields[1] AS account_id, fields[2] AS customer_id, fields[3] AS account_type, fields[4] AS currency,
       try_cast(fields[5] AS DATE) AS opened_date, fields[6] AS status,
       try_cast(fields[7] AS DECIMAL(18,2)) AS credit_limit, try_cast(fields[8] AS DECIMAL(18,2)) AS current_balance,
       try_cast(fields[9] AS DECIMAL(18,2)) AS overdraft_limit
FROM checked_lines WHERE feed = 'accounts' AND reason IS NULL
