SELECT
    asin,
    count(*) AS review_count,
    round(100 * sum(rating) / count(*)) / 100 AS avg_rating,
    min(rating) AS min_rating,
    max(rating) AS max_rating,
    min(review_date) AS first_review_date,
    max(review_date) AS last_review_date,
    count(event_id) AS live_count
FROM (FROM staged_ratings UNION ALL BY NAME FROM live_ratings) JOIN staged_catalog USING (asin)
GROUP BY asin
