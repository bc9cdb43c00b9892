SELECT account_id, a.customer_id, customer_name, customer_segment, region AS customer_region, credit_score
FROM stg_accounts a LEFT JOIN named_customers USING (customer_id)
