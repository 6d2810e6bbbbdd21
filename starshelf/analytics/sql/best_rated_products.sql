SELECT
    row_number() OVER (
        ORDER BY avg_rating DESC, review_count DESC,
            price NULLS FIRST, asin, brand, title NULLS FIRST
    ) AS pos,
    *
FROM products JOIN product_stats USING (asin)
