SELECT * FROM raw_transactions WHERE received_date <= DATE '2024-11-30'
