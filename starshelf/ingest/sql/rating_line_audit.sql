SELECT source_file, outcome, count(*) AS line_count, min(line_no) AS first_line_no
FROM (
    SELECT
        *,
        CASE
            WHEN len(fields) < 4 THEN 'short'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN review_date IS NULL THEN 'bad_time'
            WHEN '' IN (user_id, asin) THEN 'empty_id'
            WHEN rating < 1 OR rating > 5 THEN 'out_of_range'
            WHEN line_no > min(line_no) OVER (PARTITION BY raw_line) THEN 'repeat'
            ELSE 'ok'
        END AS outcome
    FROM parsed_lines
)
GROUP BY ALL
