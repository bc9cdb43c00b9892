SELECT * FROM agg_loan_repayments
