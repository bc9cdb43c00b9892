WITH loans AS (
    SELECT DISTINCT ON (application_id) application_id, disbursement_date, approved_amount, loan_type
    FROM stg_loan_applications
    WHERE status = 'Approved' AND approved_amount > 0 AND disbursement_date < DATE '2025-01-01'
      AND application_id IS NOT NULL
    ORDER BY disbursement_date DESC, approved_amount DESC, loan_type DESC
), loan_months AS (
    SELECT *, unnest(generate_series(date_trunc('month', disbursement_date), DATE '2024-12-01', INTERVAL 1 MONTH))::DATE
              AS month
    FROM loans
), standings AS (
    SELECT l.*, greatest(least(approved_amount, min(outstanding_balance)), 0) AS debt,
           max(days_overdue) > 90 AS is_bad
    FROM loan_months l
    LEFT JOIN raw_loan_repayments r ON r.application_id = l.application_id AND payment_date <= last_day(month)
    GROUP BY l.application_id, disbursement_date, approved_amount, loan_type, month
), write_offs AS (
    SELECT application_id, date_trunc('month', greatest(min(event_date), min(disbursement_date))) AS lost_in
    FROM loan_loss_events JOIN loans USING (application_id)
    WHERE written_off > 0 AND event_date IS NOT NULL
    GROUP BY application_id
), book AS (
    SELECT loan_type, month,
           sum(if(disbursement_date >= month, approved_amount, 0)) AS disbursed_uah,
           sum(if(lost_in = month, debt, 0)) AS written_off_uah,
           sum(if(lost_in <= month, 0, debt)) AS closing_uah,
           sum(if(lost_in <= month, 0, if(is_bad, debt, 0))) AS npl_uah,
           count(*) FILTER (if(lost_in <= month, 0, debt) > 0) AS open_loans
    FROM standings LEFT JOIN write_offs USING (application_id)
    GROUP BY loan_type, month
)
SELECT loan_type, month, lag(closing_uah, 1, 0) OVER (PARTITION BY loan_type ORDER BY month) AS opening_uah,
       disbursed_uah, opening_uah + disbursed_uah - written_off_uah - closing_uah AS repaid_uah,
       written_off_uah, closing_uah, npl_uah, open_loans
FROM book
