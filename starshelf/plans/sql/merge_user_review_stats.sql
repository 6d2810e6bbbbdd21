SELECT
    user_id,
    count(*) AS review_count,
    round(100 * sum(rating) / count(*)) / 100 AS avg_rating,
    min(rating) AS min_rating,
    max(rating) AS max_rating,
    min(review_date) AS first_review_date,
    max(review_date) AS last_review_date,
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM old_and_new_reviews
GROUP BY user_id
