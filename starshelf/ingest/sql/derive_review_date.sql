SELECT line_no, fields[4] AS "timestamp", review_date FROM parsed_lines
