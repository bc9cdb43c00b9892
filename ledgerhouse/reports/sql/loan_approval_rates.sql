WITH banded AS (
    SELECT DISTINCT *, (SELECT floor(max(credit_score) / 50) * 50 FROM stg_customers c
                        WHERE c.customer_id = a.customer_id)::INTEGER AS score_band
    FROM stg_loan_applications a
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY loan_type, score_band, status, rejection_reason) AS reason_uses FROM banded
)
SELECT loan_type, score_band, count(*) AS application_count, count(*) FILTER (status = 'Approved') AS approved_count,
       count(*) FILTER (status = 'Rejected') AS rejected_count,
       approved_count / nullif(approved_count + rejected_count, 0) AS approval_rate,
       coalesce(sum(requested_amount), 0) AS requested_uah,
       coalesce(sum(approved_amount) FILTER (status = 'Approved'), 0) AS approved_uah,
       first(rejection_reason ORDER BY reason_uses DESC, rejection_reason)
           FILTER (status = 'Rejected' AND rejection_reason <> '') AS top_rejection_reason
FROM counted GROUP BY 1, 2
