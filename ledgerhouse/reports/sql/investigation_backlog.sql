WITH events AS (
    SELECT min(title_case(alert_type)) AS alert_type, date_trunc('month', min(received_date)) AS opened_in,
           date_trunc('month', min(received_date) FILTER (is_confirmed_fraud IS NOT NULL)) AS decided_in
    FROM raw_fraud_alerts WHERE received_date < DATE '2025-01-01'
    GROUP BY coalesce(alert_id, 'NULL') || '||' || coalesce(transaction_id, 'NULL')
), event_months AS (
    SELECT *, unnest(generate_series(opened_in, DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month FROM events
)
SELECT alert_type, month, count(*) FILTER (opened_in = month) AS opened,
       count(*) FILTER (decided_in = month) AS decided,
       count(*) FILTER (decided_in IS NULL OR decided_in > month) AS backlog
FROM event_months GROUP BY ALL
