SELECT * FROM product_stats
