WITH daily AS (
    SELECT DISTINCT ON (event_id, received_date)
           md5(coalesce(alert_id, 'NULL') || '||' || coalesce(transaction_id, 'NULL')) AS event_id, received_date,
           alert_date, is_confirmed_fraud, loss_amount, risk_score, title_case(investigation_status) AS status
    FROM raw_fraud_alerts ORDER BY 3 DESC, 4 DESC, 5 DESC, 6 DESC, 7 DESC
), changes AS (
    SELECT *, (alert_date, risk_score, status, is_confirmed_fraud, loss_amount) AS state
    FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY event_id ORDER BY received_date)
)
SELECT event_id, (row_number() OVER in_order)::INTEGER AS version_no, received_date AS valid_from,
       lead(received_date) OVER in_order AS valid_to, alert_date, risk_score, status AS investigation_status,
       is_confirmed_fraud, loss_amount
FROM changes
WINDOW in_order AS (PARTITION BY event_id ORDER BY received_date)
