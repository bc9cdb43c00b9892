SELECT * FROM stg_loan_repayments
WHERE payment_date > (SELECT coalesce(max(payment_date), '-infinity') FROM repayments_at_cutoff)
   OR NOT EXISTS (FROM repayments_at_cutoff)
