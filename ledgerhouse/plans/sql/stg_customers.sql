SELECT * REPLACE (
           title_case(first_name) AS first_name, title_case(last_name) AS last_name, title_case(gender) AS gender,
           lower(email) AS email, title_case(city) AS city, title_case(region) AS region,
           title_case(customer_segment) AS customer_segment,
           CASE WHEN regexp_full_match(credit_score, ' *[+-]?\d{1,9}(\.\d+)? *') THEN
               if(contains(credit_score, '-'), -1, 1)
               * (regexp_extract(credit_score, '\d+')::INTEGER + regexp_matches(credit_score, '\.[5-9]')::INTEGER)
           END AS credit_score),
       2025 - year(date_of_birth) AS age_years,
       DATE '2025-01-01' - registration_date AS days_since_registration
FROM raw_customers
