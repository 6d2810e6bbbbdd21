SELECT asin, nullif(product_category, '') AS product_category
FROM listed_categories JOIN products USING (asin)
