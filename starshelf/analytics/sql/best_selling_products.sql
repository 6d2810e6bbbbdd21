SELECT
    row_number() OVER (
        ORDER BY sales_rank NULLS FIRST, price NULLS FIRST, asin, brand, title NULLS FIRST
    ) AS pos,
    sales_rank,
    products.*
FROM products JOIN best_ranks USING (asin)
