WITH days AS (
    SELECT
        root_category,
        review_date,
        count(*) AS review_count,
        count(DISTINCT user_id) AS reviewer_count,
        count(*) FILTER (rating <= 2) AS poor_count,
        round(100 * sum(rating) / count(*)) / 100 AS avg_rating
    FROM reviews
    JOIN (SELECT DISTINCT asin, path[1] AS root_category FROM listed_paths) USING (asin)
    WHERE root_category <> ''
    GROUP BY root_category, review_date
)
SELECT d.*, sum(w.review_count)::BIGINT AS week_count
FROM days d
JOIN days w
    ON w.root_category = d.root_category
    AND w.review_date BETWEEN d.review_date - INTERVAL 6 DAY AND d.review_date
GROUP BY ALL
