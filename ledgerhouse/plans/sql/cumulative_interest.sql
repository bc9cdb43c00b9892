SELECT month, interest_income_uah, cumulative_interest_income_uah FROM mart_monthly_revenue
