SELECT
    a.asin,
    a.product_category,
    row_number() OVER (
        PARTITION BY a.asin, a.product_category ORDER BY b.sales_rank, k.price NULLS FIRST, b.asin
    )::INTEGER AS pos,
    b.asin AS recommended_asin,
    b.sales_rank
FROM category_ranks a
JOIN category_ranks b ON b.product_category = a.product_category AND b.sales_rank < a.sales_rank
JOIN known k ON k.asin = b.asin
WHERE a.asin IN (SELECT asin FROM listed_categories)
QUALIFY pos <= 20
