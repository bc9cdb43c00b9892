WITH victims AS (
    SELECT customer_id, count(*) AS alert_count, sum(loss_amount) AS total_loss_uah,
           coalesce(sum(loss_amount) FILTER (is_confirmed_fraud), 0) AS confirmed_loss_uah,
           coalesce(max(risk_score), 0)::DECIMAL(5,2) AS max_risk_score
    FROM fact_fraud_events WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING total_loss_uah > 0
)
SELECT *, rank() OVER worst_first AS loss_rank,
       sum(total_loss_uah) OVER worst_first / sum(total_loss_uah) OVER () AS cumulative_share
FROM victims WINDOW worst_first AS (ORDER BY total_loss_uah DESC) QUALIFY loss_rank <= 100
