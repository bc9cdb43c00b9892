SELECT date_trunc('month', payment_date)::DATE AS month, sum(interest_paid) AS interest_income_uah,
       count(DISTINCT application_id) AS loans_serviced, count(*) FILTER (is_overdue) AS overdue_payments
FROM fact_loan_repayments GROUP BY ALL
