WITH RECURSIVE contacts AS (
    SELECT customer_id, unnest(['phone ' || nullif(ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0'), ''),
                                'email ' || nullif(trim(lower(email), ' '), '')]) AS contact
    FROM raw_customers WHERE customer_id IS NOT NULL
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM contacts
    UNION
    SELECT reach.customer_id, theirs.customer_id
    FROM reach JOIN contacts ours ON ours.customer_id = other JOIN contacts theirs ON theirs.contact = ours.contact
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
