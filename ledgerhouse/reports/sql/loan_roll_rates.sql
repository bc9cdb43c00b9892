WITH instalments AS (
    SELECT loan_type, arg_max(overdue_bucket, days_overdue) AS from_bucket,
           lead(from_bucket) OVER (PARTITION BY loan_type, application_id ORDER BY scheduled_date) AS to_bucket
    FROM fact_loan_repayments
    WHERE application_id IS NOT NULL AND scheduled_date IS NOT NULL AND days_overdue IS NOT NULL
    GROUP BY loan_type, application_id, scheduled_date
)
SELECT loan_type, from_bucket, to_bucket, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY loan_type, from_bucket) AS roll_rate
FROM instalments WHERE to_bucket IS NOT NULL GROUP BY 1, 2, 3
