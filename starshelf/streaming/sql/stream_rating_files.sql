SELECT
    source_file,
    count(*) FILTER (is_stored) AS stored_count,
    count(*) FILTER (NOT is_stored) AS malformed_count,
    sum(IF(is_stored, rating, 0))::BIGINT AS rating_sum,
    min(review_date) FILTER (is_stored) AS first_review_date,
    max(review_date) FILTER (is_stored) AS last_review_date
FROM (SELECT *, rating IS NOT NULL AND review_date IS NOT NULL AS is_stored FROM parsed_lines)
GROUP BY source_file
