SELECT DISTINCT ON (product_category) product_category, sales_rank, products.*
FROM (SELECT nullif(product_category, '') AS product_category, asin FROM listed_categories)
JOIN products USING (asin)
JOIN best_ranks USING (asin)
ORDER BY sales_rank NULLS FIRST, price NULLS FIRST, asin, brand, title NULLS FIRST
