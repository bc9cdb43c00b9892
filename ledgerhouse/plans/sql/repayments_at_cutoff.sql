SELECT * FROM raw_loan_repayments WHERE received_date <= DATE '2024-11-30'
