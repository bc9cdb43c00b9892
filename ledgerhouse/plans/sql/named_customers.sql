SELECT *, first_name || ' ' || last_name AS customer_name FROM stg_customers
