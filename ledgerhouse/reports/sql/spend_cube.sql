SELECT grouping(month, customer_segment, merchant_category, channel)::INTEGER AS grouping_level,
       month, customer_segment, merchant_category, channel,
       count(*) AS transaction_count, sum(amount_uah) AS spend_uah, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM fact_transactions)
WHERE status = 'Completed' AND transaction_direction = 'debit'
GROUP BY CUBE (month, customer_segment, merchant_category, channel) HAVING count(*) > 0
