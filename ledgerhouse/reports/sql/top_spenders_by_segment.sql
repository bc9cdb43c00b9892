SELECT customer_segment, customer_id, customer_name, lifetime_spend_uah, spend_rank_in_segment,
       lifetime_spend_uah / nullif(sum(lifetime_spend_uah) OVER (PARTITION BY customer_segment), 0) AS segment_share,
       (SELECT merchant_category FROM fact_transactions fact
        WHERE fact.customer_id = mart.customer_id AND amount < 0 AND merchant_category IS NOT NULL
        GROUP BY merchant_category ORDER BY sum(amount_uah) DESC, merchant_category LIMIT 1) AS top_category
FROM mart_customer_360 mart
QUALIFY spend_rank_in_segment <= 10 AND lifetime_spend_uah > 0
