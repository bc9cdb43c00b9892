SELECT application_id, loan_status, max_days_overdue, npl_status FROM mart_loan_portfolio
