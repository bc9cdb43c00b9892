WITH arrivals(feed, received_date, business_date, amount) AS (
    SELECT 'transactions', received_date, transaction_date, amount FROM raw_transactions
    UNION ALL SELECT 'fraud_alerts', received_date, alert_date, loss_amount FROM raw_fraud_alerts
    UNION ALL SELECT 'loan_repayments', received_date, payment_date, amount_paid FROM raw_loan_repayments
), marked AS (
    SELECT *, max(business_date) OVER (PARTITION BY feed ORDER BY received_date
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mark,
           mark IS NOT NULL AND (business_date > mark) IS NOT TRUE AS missed
    FROM arrivals
)
SELECT feed, date_trunc('month', received_date)::DATE AS received_month, count(*) AS received_rows,
       count(*) FILTER (missed) AS missed_rows, coalesce(sum(abs(amount)) FILTER (missed), 0) AS missed_amount,
       max(received_date - business_date) FILTER (missed) AS max_days_late
FROM marked GROUP BY ALL
