SELECT application_id, approved_amount, total_principal_paid, pct_repaid FROM mart_loan_portfolio
