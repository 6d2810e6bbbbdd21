SELECT user_id, asin, fields[3] AS rating, fields[4] AS "timestamp"
FROM parsed_lines
WHERE len(fields) >= 4
