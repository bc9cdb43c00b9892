WITH holdings AS (
    SELECT customer_id, account_id, max(current_balance * coalesce(factor, 1)) AS balance
    FROM stg_accounts LEFT JOIN conversion_rates ON code = upper(currency)
    WHERE account_id IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT customer_id, application_id, max(approved_amount) AS approved, max(current_outstanding_balance) AS debt
    FROM mart_loan_portfolio WHERE loan_status = 'Approved' AND application_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, count(account_id) AS account_count, coalesce(sum(balance), 0) AS balance_uah,
       count(application_id) AS loan_count, coalesce(sum(approved), 0) AS approved_uah,
       coalesce(sum(debt), 0) AS debt_uah, balance_uah - debt_uah::DECIMAL(38,8) AS net_position_uah
FROM (SELECT DISTINCT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)
LEFT JOIN holdings USING (customer_id)
GROUP BY customer_id
