SELECT month, interest_income_uah, confirmed_fraud_losses_uah, net_revenue_uah FROM mart_monthly_revenue
