SELECT application_id, customer_name, total_payments_made, total_paid, max_days_overdue, last_payment_date
FROM mart_loan_portfolio
