WITH totals(table_name, row_count, distinct_keys, amount) AS (
    SELECT 'fact_transactions', count(*), count(DISTINCT transaction_id), sum(amount_uah) FROM fact_transactions
    UNION ALL SELECT 'fact_fraud_events', count(*), count(DISTINCT event_id), sum(transaction_amount_uah)
    FROM fact_fraud_events
    UNION ALL SELECT 'fact_loan_repayments', count(*), count(DISTINCT repayment_id), sum(cumulative_paid)::DECIMAL(38,8)
    FROM fact_loan_repayments
    UNION ALL SELECT 'mart_customer_360', count(*), count(DISTINCT customer_id), sum(lifetime_spend_uah)
    FROM mart_customer_360
    UNION ALL SELECT 'mart_loan_portfolio', count(*), count(DISTINCT application_id),
                     sum(current_outstanding_balance)::DECIMAL(38,8)
    FROM mart_loan_portfolio
    UNION ALL SELECT 'mart_monthly_revenue', count(*), count(DISTINCT month), sum(net_revenue_uah)::DECIMAL(38,8)
    FROM mart_monthly_revenue
)
SELECT * EXCLUDE (amount), coalesce(amount, 0) AS control_total FROM totals
