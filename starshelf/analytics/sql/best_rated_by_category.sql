SELECT DISTINCT ON (product_category) *
FROM (SELECT nullif(product_category, '') AS product_category, asin FROM listed_categories)
JOIN products USING (asin)
JOIN product_stats USING (asin)
ORDER BY avg_rating DESC, review_count DESC, asin, brand, title NULLS FIRST, price NULLS FIRST
