SELECT customer_id, last_transaction_date, days_since_last_txn, churn_risk FROM mart_customer_360
