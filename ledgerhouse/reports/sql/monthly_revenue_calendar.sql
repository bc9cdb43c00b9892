WITH calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM mart_monthly_revenue
), months AS (
    SELECT month, coalesce(sum(transaction_count), 0)::BIGINT AS transaction_count,
           coalesce(sum(total_spend_uah), 0) AS total_spend_uah, coalesce(sum(net_revenue_uah), 0) AS net_revenue_uah
    FROM calendar LEFT JOIN mart_monthly_revenue USING (month) GROUP BY month
)
SELECT *,
       (SELECT (this.total_spend_uah - total_spend_uah) / nullif(total_spend_uah, 0) * 100 FROM months
        WHERE month = this.month - INTERVAL 1 MONTH) AS spend_mom_pct,
       (SELECT (this.total_spend_uah - total_spend_uah) / nullif(total_spend_uah, 0) * 100 FROM months
        WHERE month = this.month - INTERVAL 1 YEAR) AS spend_yoy_pct,
       (SELECT sum(net_revenue_uah) FROM months
        WHERE month BETWEEN date_trunc('year', this.month) AND this.month) AS net_revenue_ytd_uah,
       (SELECT 1 + count(*) FROM months WHERE transaction_count > this.transaction_count) AS activity_rank
FROM months this
