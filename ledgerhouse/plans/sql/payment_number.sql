SELECT repayment_id, application_id, payment_date, payment_number FROM fact_loan_repayments
