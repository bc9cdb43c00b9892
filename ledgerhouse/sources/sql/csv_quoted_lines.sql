SELECT a.* EXCLUDE (line_id), line_text FROM loaded_fraud_alerts a JOIN csv_lines l ON a.line_id = l.line_id
