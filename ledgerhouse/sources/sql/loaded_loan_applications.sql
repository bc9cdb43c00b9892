SELECT line_id, fields[1] AS application_id, fields[2] AS customer_id, try_cast(fields[3] AS DATE) AS application_date,
       fields[4] AS loan_type, try_cast(fields[5] AS DECIMAL(18,2)) AS requested_amount,
       try_cast(fields[6] AS DECIMAL(18,2)) AS approved_amount, try_cast(fields[7] AS DECIMAL(5,2)) AS interest_rate,
       try_cast(fields[8] AS INTEGER) AS term_months, fields[9] AS status, fields[10] AS rejection_reason,
       try_cast(fields[11] AS DATE) AS disbursement_date
FROM checked_lines WHERE feed = 'loan_applications' AND reason IS NULL
