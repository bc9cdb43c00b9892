WITH batch AS (SELECT * FROM fact_loan_repayments{stg_loan_repayments: incremental_date_filter})
SELECT * FROM fact_loan_repayments{raw_loan_repayments: repayments_at_cutoff} ANTI JOIN batch USING (repayment_id)
UNION ALL SELECT * FROM batch
