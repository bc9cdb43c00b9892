-- Timestamps are whole seconds, so a span without its first instant is one second shorter.
SELECT transaction_id, account_id, transaction_timestamp, amount_uah,
       count(*) OVER (timeline RANGE INTERVAL 3599 SECONDS PRECEDING) AS count_1h,
       count(*) OVER (timeline RANGE INTERVAL 86399 SECONDS PRECEDING) AS count_24h,
       count(*) OVER (timeline RANGE INTERVAL 2591999 SECONDS PRECEDING) AS count_30d,
       sum(amount_uah) OVER (timeline RANGE INTERVAL 86399 SECONDS PRECEDING) AS spend_24h_uah,
       sum(amount_uah) OVER (timeline RANGE INTERVAL 2591999 SECONDS PRECEDING) AS spend_30d_uah
FROM unique_transactions WHERE amount < 0 AND account_id IS NOT NULL AND transaction_timestamp IS NOT NULL
WINDOW timeline AS (PARTITION BY account_id ORDER BY transaction_timestamp)
