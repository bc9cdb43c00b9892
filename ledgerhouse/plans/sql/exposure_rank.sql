SELECT application_id, current_outstanding_balance, exposure_rank FROM mart_loan_portfolio
