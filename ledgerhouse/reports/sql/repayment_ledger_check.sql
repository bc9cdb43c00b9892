WITH ledger AS (
    SELECT *, CASE WHEN application_id IS NOT NULL THEN
        lag(outstanding_balance) OVER (PARTITION BY application_id ORDER BY payment_date, payment) - principal_paid
    END AS expected_balance
    FROM (SELECT DISTINCT * FROM stg_loan_repayments) payment
)
SELECT repayment_id, application_id, payment_date, outstanding_balance, expected_balance,
       coalesce(amount_paid <> principal_paid + interest_paid, false) AS bad_split,
       coalesce(is_overdue <> (days_overdue > 0), false) AS bad_flag,
       coalesce(outstanding_balance <> expected_balance, false) AS bad_balance
FROM ledger WHERE bad_split OR bad_flag OR bad_balance
