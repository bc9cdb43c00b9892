SELECT *, date_diff('day', scheduled_date, payment_date) AS days_early_or_late,
       -- The published overdue buckets.
       CASE WHEN days_overdue = 0 THEN 'On Time' WHEN days_overdue <= 30 THEN 'Slightly Late'
            WHEN days_overdue <= 90 THEN 'Moderately Late' ELSE 'Severely Late' END AS overdue_bucket
FROM stg_loan_repayments
