SELECT customer_id, first_name, last_name, customer_name FROM named_customers
