SELECT customer_id, count(*) AS total_accounts, sum(current_balance) AS total_balance_uah,
       sum(credit_limit) AS total_credit_limit
FROM stg_accounts GROUP BY ALL
