SELECT customer_id, count(*) FILTER (loan_status = 'Approved') AS approved_loans,
       sum(if(loan_status = 'Approved', approved_amount, NULL)) AS total_loan_amount_uah
FROM fact_loan_repayments GROUP BY ALL
