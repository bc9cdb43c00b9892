WITH spellings AS (
    SELECT column_name, spelling, title_case(spelling) AS label, count(*) AS uses
    FROM (UNPIVOT (FROM raw_transactions) ON transaction_type, merchant_category, merchant_name, city, channel, status
          INTO NAME column_name VALUE spelling)
    GROUP BY column_name, spelling
)
SELECT column_name, label, sum(uses)::BIGINT AS row_count, count(*) AS spelling_count,
       first(spelling ORDER BY uses DESC, spelling) AS commonest_spelling
FROM spellings GROUP BY ALL
