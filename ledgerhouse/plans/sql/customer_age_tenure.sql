SELECT customer_id, date_of_birth, registration_date, age_years, days_since_registration FROM stg_customers
