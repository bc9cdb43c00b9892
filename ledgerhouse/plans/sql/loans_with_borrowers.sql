SELECT l.* RENAME (status AS loan_status), customer_name, customer_segment, credit_score, city, region
FROM stg_loan_applications l LEFT JOIN named_customers USING (customer_id)
