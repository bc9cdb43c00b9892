WITH placed AS (
    SELECT area_level, if(area_level <> 'total', mart.region, NULL) AS region,
           if(area_level = 'city', mart.city, NULL) AS city,
           customer_id, npl_status, current_outstanding_balance AS balance
    FROM (SELECT *, unnest(['city', 'region', 'total']) AS area_level FROM mart_loan_portfolio) mart
    WHERE loan_status = 'Approved' AND current_outstanding_balance > 0
)
SELECT area_level, region, city, count(*) AS loan_count, count(DISTINCT customer_id) AS borrower_count,
       sum(balance) AS exposure_uah, sum(if(npl_status = 'Non-Performing', balance, 0)) AS npl_exposure_uah,
       max(borrowed) FILTER (customer_id IS NOT NULL) / exposure_uah AS top_borrower_share
FROM (SELECT *, sum(balance) OVER (PARTITION BY area_level, region, city, customer_id) AS borrowed FROM placed)
GROUP BY 1, 2, 3
