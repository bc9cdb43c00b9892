SELECT repayment_id, days_overdue, overdue_bucket FROM payments_with_lateness
