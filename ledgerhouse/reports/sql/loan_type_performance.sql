SELECT loan_type, count(*) AS loan_count, count(*) FILTER (npl_status = 'Watchlist') AS watchlist_loans,
       count(*) FILTER (npl_status = 'Non-Performing') AS non_performing_loans,
       coalesce(sum(current_outstanding_balance), 0) AS exposure_uah,
       coalesce(sum(current_outstanding_balance) FILTER (npl_status = 'Non-Performing'), 0) AS npl_exposure_uah,
       npl_exposure_uah / nullif(exposure_uah, 0) AS npl_ratio,
       sum(total_principal_paid) / nullif(sum(approved_amount), 0) AS repaid_ratio,
       sum(overdue_payments) / nullif(sum(total_payments_made), 0) AS overdue_ratio
FROM mart_loan_portfolio WHERE loan_status = 'Approved' GROUP BY loan_type
