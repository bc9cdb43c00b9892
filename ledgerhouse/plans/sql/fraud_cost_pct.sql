SELECT month, interest_income_uah, confirmed_fraud_losses_uah, fraud_cost_pct_of_revenue FROM mart_monthly_revenue
