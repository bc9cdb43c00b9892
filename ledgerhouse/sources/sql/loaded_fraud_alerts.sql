SELECT line_id, fields[1] AS alert_id, fields[2] AS transaction_id, fields[3] AS account_id,
       try_cast(fields[4] AS DATE) AS alert_date, fields[5] AS alert_type,
       try_cast(fields[6] AS DECIMAL(5,2)) AS risk_score, fields[7] AS investigation_status,
       try_cast(fields[8] AS BOOLEAN) AS is_confirmed_fraud, fields[9] AS fraud_type,
       try_cast(fields[10] AS DECIMAL(18,2)) AS loss_amount
FROM checked_lines WHERE feed = 'fraud_alerts' AND reason IS NULL
