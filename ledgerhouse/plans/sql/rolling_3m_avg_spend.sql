SELECT month, total_spend_uah, rolling_3m_avg_spend_uah FROM mart_monthly_revenue
