SELECT * FROM fact_fraud_events_incremental{fraud_fact_at_cutoff: first_run_fraud_fact,
                                            fact_transactions: fact_transactions_incremental}
