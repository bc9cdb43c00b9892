WITH positions AS (
    SELECT l.* EXCLUDE (requested_amount, rejection_reason),
           coalesce(COLUMNS('^(total_.*|overdue_payments|max_days_overdue)$'), 0), last_payment_date,
           coalesce(lowest_balance, approved_amount) AS current_outstanding_balance
    FROM loans_with_borrowers l LEFT JOIN agg_loan_repayments USING (application_id)
)
SELECT application_id, customer_id, customer_name, customer_segment, credit_score, city, region, loan_type,
       application_date, approved_amount, interest_rate, term_months, loan_status, disbursement_date,
       total_payments_made, overdue_payments, total_paid, total_principal_paid, total_interest_paid,
       current_outstanding_balance, max_days_overdue, last_payment_date,
       -- The published states of a loan.
       CASE WHEN loan_status <> 'Approved' THEN 'Not Applicable' WHEN max_days_overdue > 90 THEN 'Non-Performing'
            WHEN max_days_overdue > 30 THEN 'Watchlist' ELSE 'Performing' END AS npl_status,
       -- Whole-number division to one more digit, then rounding that digit, is exact.
       round(((total_principal_paid * 1000000)::HUGEINT
              // nullif(approved_amount::DECIMAL(38,2) * 100, 0)::HUGEINT) / 10) / 10 AS pct_repaid,
       rank() OVER (ORDER BY current_outstanding_balance DESC NULLS LAST) AS exposure_rank,
       rank() OVER (PARTITION BY loan_type ORDER BY overdue_payments DESC) AS overdue_rank_in_type
FROM positions
