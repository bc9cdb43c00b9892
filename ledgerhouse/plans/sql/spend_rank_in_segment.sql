SELECT customer_id, customer_segment, lifetime_spend_uah, spend_rank_in_segment FROM mart_customer_360
