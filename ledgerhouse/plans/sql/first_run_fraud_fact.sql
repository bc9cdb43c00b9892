SELECT * FROM fraud_fact_at_cutoff{fact_transactions: transaction_fact_at_cutoff}
