WITH figures AS (
    SELECT asin, count(*) AS review_count, round(100 * sum(rating) / count(*)) / 100 AS avg_rating
    FROM reviews
    WHERE review_date >= TIMESTAMP '2014-04-01'
    GROUP BY asin
)
SELECT
    row_number() OVER (
        ORDER BY review_count DESC, avg_rating DESC,
            price NULLS FIRST, asin, brand, title NULLS FIRST
    ) AS pos,
    *
FROM figures JOIN products USING (asin)
