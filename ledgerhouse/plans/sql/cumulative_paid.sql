SELECT repayment_id, application_id, payment_date, amount_paid, cumulative_paid FROM fact_loan_repayments
