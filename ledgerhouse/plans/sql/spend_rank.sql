SELECT customer_id, lifetime_spend_uah, spend_rank FROM mart_customer_360
