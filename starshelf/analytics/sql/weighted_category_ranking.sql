WITH weighted AS (
    SELECT
        asin,
        count(*) AS review_count,
        (sum(rating) + 10 * (SELECT sum(rating) / count(*) FROM reviews)) / (count(*) + 10)
            AS weighted_rating
    FROM reviews
    GROUP BY asin
)
SELECT
    product_category,
    row_number() OVER (
        PARTITION BY product_category ORDER BY weighted_rating DESC, review_count DESC, asin
    )::INTEGER AS pos,
    weighted.*
FROM members JOIN weighted USING (asin)
QUALIFY pos <= 20
