SELECT line_id, phone, credit_score FROM loaded_customers
