SELECT * EXCLUDE (line_id) FROM loaded_loan_applications
