SELECT month, total_spend_uah, spend_mom_pct_change FROM mart_monthly_revenue
