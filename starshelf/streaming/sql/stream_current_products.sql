SELECT
    asin, update_id, crawled_at, brand, title, price,
    list_min(map_values(sales_ranks)) AS sales_rank
FROM latest_updates
WHERE NOT delisted
