SELECT customer_segment, region, churn_risk, count(*) AS customer_count,
       count(*) - count(last_transaction_date) AS never_transacted, count(*) FILTER (NOT is_active) AS marked_inactive,
       sum(total_balance_uah) AS total_balance_uah,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_segment, region) AS customer_share
FROM mart_customer_360 GROUP BY 1, 2, 3
