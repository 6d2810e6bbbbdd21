WITH figures AS (
    SELECT asin, count(*) AS review_count, round(100 * sum(rating) / count(*)) / 100 AS avg_rating
    FROM reviews
    WHERE year(review_date) >= 2014 AND month(review_date) >= 4
    GROUP BY asin
)
SELECT
    row_number() OVER (
        ORDER BY avg_rating DESC, review_count DESC,
            price NULLS FIRST, asin, brand, title NULLS FIRST
    ) AS pos,
    *
FROM figures JOIN products USING (asin)
