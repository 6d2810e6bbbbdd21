SELECT
    user_id,
    asin,
    first(rating ORDER BY review_date DESC, rating DESC) AS rating,
    max(review_date) AS review_date,
    min(review_date) AS first_review_date,
    count(*) AS rating_count
FROM staged_ratings
WHERE user_id <> '' AND asin <> ''
GROUP BY user_id, asin
