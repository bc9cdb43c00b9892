SELECT alert_id, risk_score,
       -- The published risk levels.
       CASE WHEN risk_score >= 80 THEN 'High' WHEN risk_score >= 50 THEN 'Medium' WHEN risk_score >= 20 THEN 'Low'
            ELSE 'Minimal' END AS risk_level
FROM stg_fraud_alerts
