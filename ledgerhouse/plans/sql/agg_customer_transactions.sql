SELECT customer_id, count(*) AS total_transactions, sum(if(amount < 0, amount_uah, NULL)) AS lifetime_spend_uah,
       max(transaction_date) AS last_transaction_date, count(*) FILTER (is_flagged) AS flagged_txn_count
FROM fact_transactions GROUP BY ALL
