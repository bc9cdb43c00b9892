SELECT COLUMNS(lambda name: name <> 'received_date') FROM raw_loan_repayments
