SELECT line_id, fields[1] AS repayment_id, fields[2] AS application_id, try_cast(fields[3] AS DATE) AS payment_date,
       try_cast(fields[4] AS DATE) AS scheduled_date, try_cast(fields[5] AS DECIMAL(18,2)) AS amount_paid,
       try_cast(fields[6] AS DECIMAL(18,2)) AS principal_paid, try_cast(fields[7] AS DECIMAL(18,2)) AS interest_paid,
       try_cast(fields[8] AS DECIMAL(18,2)) AS outstanding_balance, try_cast(fields[9] AS BOOLEAN) AS is_overdue,
       try_cast(fields[10] AS INTEGER) AS days_overdue
FROM checked_lines WHERE feed = 'loan_repayments' AND reason IS NULL
