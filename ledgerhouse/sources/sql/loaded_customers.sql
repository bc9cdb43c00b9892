SELECT line_id, fields[1] AS customer_id, fields[2] AS first_name, fields[3] AS last_name,
       try_cast(fields[4] AS DATE) AS date_of_birth, fields[5] AS gender, fields[6] AS phone, fields[7] AS email,
       fields[8] AS city, fields[9] AS region, try_cast(fields[10] AS DATE) AS registration_date,
       fields[11] AS customer_segment, fields[12] AS credit_score, try_cast(fields[13] AS BOOLEAN) AS is_active
FROM checked_lines WHERE feed = 'customers' AND reason IS NULL
