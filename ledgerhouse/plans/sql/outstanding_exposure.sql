SELECT application_id, approved_amount, current_outstanding_balance FROM mart_loan_portfolio
