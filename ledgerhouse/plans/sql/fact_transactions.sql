WITH owned AS (
    SELECT transaction_id, t.account_id, customer_id, customer_name, customer_segment, customer_region,
           transaction_date, transaction_time, transaction_timestamp, transaction_type, merchant_category,
           merchant_name, city, country, channel, status, amount, currency, amount_abs, transaction_direction,
           is_flagged, is_weekend, is_high_value, amount_uah
    FROM valued_transactions t LEFT JOIN account_owners USING (account_id)
), posted AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY transaction_timestamp, owned) AS posting FROM owned
)
SELECT * EXCLUDE (posting),
       sum(amount) OVER (PARTITION BY account_id ORDER BY posting) AS running_balance_uah,
       count(*) OVER (PARTITION BY account_id ORDER BY transaction_timestamp IS NULL, posting DESC) AS txn_recency_rank
FROM posted
