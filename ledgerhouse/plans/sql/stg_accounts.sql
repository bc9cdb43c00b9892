SELECT account_id, customer_id, title_case(account_type) AS account_type, title_case(currency) AS currency,
       opened_date, title_case(status) AS account_status, credit_limit, current_balance, overdraft_limit,
       (current_balance::DECIMAL(19,2) + if(raw.account_type = 'CURRENT', overdraft_limit, 0))::DECIMAL(19,2)
           AS available_balance
FROM raw_accounts raw
