SELECT * FROM warehouse_full_build{fact_transactions: fact_transactions_incremental,
                                   fact_fraud_events: second_run_fraud_fact,
                                   fact_loan_repayments: fact_loan_repayments_incremental}
