WITH loans AS (
    SELECT date_trunc('month', min(disbursement_date))::DATE AS vintage_month,
           (SELECT min(payment_date) FROM stg_loan_repayments p
            WHERE p.application_id = a.application_id AND days_overdue > 90) AS turned_bad
    FROM stg_loan_applications a
    WHERE status = 'Approved' AND application_id IS NOT NULL AND disbursement_date < DATE '2025-01-01'
    GROUP BY application_id
), ages AS (
    SELECT *,
           unnest(generate_series(0, date_diff('month', vintage_month, DATE '2024-12-01')))::INTEGER AS months_on_book
    FROM loans
)
SELECT vintage_month, months_on_book, count(*) AS loan_count,
       count(*) FILTER (date_diff('month', vintage_month, turned_bad) <= months_on_book) AS bad_loans,
       bad_loans / loan_count AS bad_rate
FROM ages GROUP BY 1, 2
