-- Spelled out day by day.
WITH booked AS (
    SELECT account_id, transaction_date AS day, count(*) AS movements,
           sum(if(amount > 0, amount_uah, 0)) AS inflow, sum(if(amount < 0, amount_uah, 0)) AS outflow
    FROM unique_transactions
    WHERE status = 'Completed' AND account_id IS NOT NULL AND amount IS NOT NULL
      AND transaction_date < DATE '2025-01-01'
    GROUP BY ALL
), calendar AS (
    SELECT account_id,
           unnest(generate_series(date_trunc('month', min(day)), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM booked GROUP BY account_id
), days AS (
    SELECT *, sum(coalesce(inflow - outflow, 0)) OVER (PARTITION BY account_id ORDER BY day) AS balance
    FROM calendar LEFT JOIN booked USING (account_id, day)
)
SELECT account_id, date_trunc('month', day)::DATE AS month, coalesce(sum(movements), 0)::BIGINT AS transaction_count,
       arg_min(balance - coalesce(inflow - outflow, 0), day) AS opening_uah,
       coalesce(sum(inflow), 0) AS inflow_uah, coalesce(sum(outflow), 0) AS outflow_uah,
       arg_max(balance, day) AS closing_uah, avg(balance) AS avg_daily_balance_uah
FROM days GROUP BY 1, 2
