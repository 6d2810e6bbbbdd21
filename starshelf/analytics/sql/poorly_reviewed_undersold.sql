WITH standings AS (
    SELECT
        asin,
        rank() OVER (PARTITION BY product_category ORDER BY sales_rank) - 1 AS ahead,
        count(*) OVER (PARTITION BY product_category) AS ranked
    FROM category_ranks
)
SELECT *
FROM (
    SELECT
        asin,
        review_count,
        avg_rating,
        review_count >= 5 AND avg_rating < 3 AS poorly_reviewed,
        coalesce(bool_and(5 * ahead >= 4 * ranked), false) AS undersold
    FROM known LEFT JOIN standings USING (asin)
    GROUP BY ALL
)
WHERE poorly_reviewed OR undersold
