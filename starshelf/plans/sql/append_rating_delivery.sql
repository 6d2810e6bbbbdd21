SELECT
    review_date,
    count(*) FILTER (NOT is_new) AS old_count,
    count(*) FILTER (is_new) AS added_count,
    count(*) AS review_count,
    sum(rating)::BIGINT AS rating_sum
FROM old_and_new_reviews
GROUP BY review_date
