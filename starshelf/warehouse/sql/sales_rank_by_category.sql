SELECT asin, sales_rank, nullif(product_category, '') AS product_category
FROM listed_ranks JOIN products USING (asin)
