SELECT * FROM fact_transactions{raw_transactions: transactions_at_cutoff}
