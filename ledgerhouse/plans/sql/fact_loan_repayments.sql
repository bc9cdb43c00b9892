WITH payments AS (
    SELECT repayment_id, p.application_id, customer_id, customer_name, customer_segment, credit_score, loan_type,
           approved_amount, interest_rate, term_months, loan_status, disbursement_date,
           p.* EXCLUDE (repayment_id, application_id)
    FROM payments_with_lateness p LEFT JOIN loans_with_borrowers USING (application_id)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY payment_date, payments) AS payment_number
    FROM payments
)
SELECT * EXCLUDE (payment_number),
       sum(amount_paid) OVER (PARTITION BY application_id ORDER BY payment_number) AS cumulative_paid, payment_number
FROM numbered
