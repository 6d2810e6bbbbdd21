SELECT *
FROM (
    SELECT
        asin,
        review_date,
        count(*) AS review_count,
        (
            SELECT count(*)
            FROM reviews p
            WHERE p.asin = r.asin
                AND date_diff('day', p.review_date, r.review_date) BETWEEN 1 AND 28
        ) AS prior_count,
        count(DISTINCT user_id) AS reviewer_count,
        round(100 * sum(rating) / count(*)) / 100 AS avg_rating
    FROM reviews r
    GROUP BY asin, review_date
    HAVING count(*) >= 10
)
WHERE 28 * review_count >= 10 * prior_count
