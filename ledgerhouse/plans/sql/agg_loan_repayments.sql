SELECT application_id, count(*) AS total_payments_made, count(*) FILTER (is_overdue) AS overdue_payments,
       sum(amount_paid) AS total_paid, sum(principal_paid) AS total_principal_paid,
       sum(interest_paid) AS total_interest_paid,
       max(days_overdue) AS max_days_overdue, min(outstanding_balance) AS lowest_balance,
       max(payment_date) AS last_payment_date
FROM fact_loan_repayments GROUP BY application_id
