WITH units AS (
    SELECT *, (total_spend_uah * 100000000)::HUGEINT AS spend, (interest_income_uah * 100)::HUGEINT AS interest,
           (confirmed_fraud_losses_uah * 100)::HUGEINT AS losses
    FROM join_monthly_series
)
SELECT * EXCLUDE (spend, interest, losses),
       interest_income_uah - confirmed_fraud_losses_uah AS net_revenue_uah,
       -- Whole-number division to one more digit, then rounding that digit, is exact.
       round((losses * 100000 // nullif(interest, 0)) / 10) / 100 AS fraud_cost_pct_of_revenue,
       round(((spend - lag(spend) OVER timeline) * 100000 // nullif(lag(spend) OVER timeline, 0)) / 10) / 100
           AS spend_mom_pct_change,
       avg(total_spend_uah) OVER (timeline ROWS 2 PRECEDING) AS rolling_3m_avg_spend_uah,
       sum(interest_income_uah) OVER timeline AS cumulative_interest_income_uah
FROM units
WINDOW timeline AS (ORDER BY month NULLS LAST, total_fraud_alerts, transaction_count)
