SELECT * REPLACE (title_case(loan_type) AS loan_type, title_case(status) AS status,
                  title_case(rejection_reason) AS rejection_reason)
FROM raw_loan_applications
