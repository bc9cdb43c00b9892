SELECT l.feed, l.file_name,
       count(c.line_id) AS data_lines,
       count(c.reason) AS bad_lines,
       min(c.line_no) FILTER (c.reason IS NOT NULL) AS first_bad_line_no,
       arg_min(c.reason, c.line_no) FILTER (c.reason IS NOT NULL) AS first_reason,
       bad_lines = 0 AS accepted,
       if(accepted, data_lines, 0) AS stored_rows
FROM csv_lines l LEFT JOIN checked_lines c ON l.line_id = c.line_id
GROUP BY l.feed, l.file_name
