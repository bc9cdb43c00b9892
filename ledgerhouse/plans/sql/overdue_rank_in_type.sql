SELECT application_id, loan_type, overdue_payments, overdue_rank_in_type FROM mart_loan_portfolio
