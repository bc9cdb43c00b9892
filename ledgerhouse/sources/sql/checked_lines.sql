-- Every data line with its fields and the reason, if any, why it cannot be loaded.
WITH shapes(feed, kinds) AS (
    -- One letter per column: text, date, boolean, integer, money, percentage or score, rate.
    VALUES ('customers', 'tttdtttttdttb'), ('accounts', 'ttttdtmmm'), ('transactions', 'ttdtmttttttttb'),
           ('exchange_rates', 'tdttr'), ('fraud_alerts', 'tttdtptbtm'),
           ('loan_applications', 'ttdtmmpittd'), ('loan_repayments', 'ttddmmmmbi')
), records AS (
    SELECT *, if(regexp_full_match(line_text, '"([^"]|"")*"'), replace(line_text[2:-2], '""', '"'), line_text) AS record
    FROM csv_lines LEFT JOIN shapes USING (feed)
    WHERE line_no <> 1 AND line_text <> ''
), separated AS (
    SELECT *, [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM records
)
SELECT line_id, feed, file_name, line_no, line_text, fields, CASE
    WHEN kinds IS NULL THEN 'feed'
    WHEN NOT regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'quoting'
    WHEN len(fields) <> length(kinds) THEN 'field_count'
    WHEN list_contains(list_transform(fields, lambda field, i: field IS NULL OR CASE kinds[i]
        WHEN 'd' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d') AND field >= '0001'
            AND try_cast(field AS DATE) IS NOT NULL
        WHEN 'b' THEN lower(field) IN ('true', 'false')
        WHEN 'i' THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS INTEGER) IS NOT NULL
        WHEN 'm' THEN regexp_full_match(field, '-?0*\d{1,16}(\.\d{1,2})?')
        WHEN 'p' THEN regexp_full_match(field, '-?0*\d{1,3}(\.\d{1,2})?')
        WHEN 'r' THEN regexp_full_match(field, '-?0*\d{1,12}(\.\d{1,6})?')
        ELSE true END), false) THEN 'value'
END AS reason
FROM separated
