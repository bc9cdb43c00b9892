SELECT account_id, transaction_date, count(*) AS transaction_count, count(*) FILTER (is_flagged) AS flagged_count,
       sum(if(amount < 0, amount_uah, 0)) AS debits_uah,
       transaction_date - lag(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date) AS idle_days
FROM unique_transactions WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2 QUALIFY idle_days > 180
