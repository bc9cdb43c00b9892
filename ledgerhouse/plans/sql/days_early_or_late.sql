SELECT repayment_id, scheduled_date, payment_date, days_early_or_late FROM payments_with_lateness
