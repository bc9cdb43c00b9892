-- The factor for each foreign currency that has one; any other currency converts at 1.
SELECT currency_from AS code, rate::DECIMAL(19,6) AS factor
FROM latest_rates WHERE currency_to = 'UAH' AND currency_from <> 'UAH'
