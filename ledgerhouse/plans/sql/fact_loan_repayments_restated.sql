SELECT *, EXISTS (FROM raw_loan_repayments raw WHERE raw.application_id IS NOT DISTINCT FROM fact.application_id
                  AND received_date > DATE '2024-11-30') AS restated
FROM fact_loan_repayments fact
