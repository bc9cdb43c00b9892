SELECT repayment_id, application_id, customer_id, customer_name, loan_type, approved_amount, loan_status
FROM fact_loan_repayments
