SELECT *, EXISTS (FROM raw_transactions raw WHERE raw.account_id IS NOT DISTINCT FROM fact.account_id
                  AND received_date > DATE '2024-11-30') AS restated
FROM fact_transactions fact
