SELECT DISTINCT ON (event_id)
    event_id,
    e.asin,
    rated_at,
    CASE
        WHEN u.delisted THEN 'delisted'
        WHEN NOT u.delisted THEN 'crawl'
        WHEN c.asin IS NOT NULL THEN 'catalog'
        ELSE 'unknown'
    END AS price_source,
    CASE price_source WHEN 'crawl' THEN u.price WHEN 'catalog' THEN c.price END AS price,
    update_id
FROM rating_feed e
LEFT JOIN catalog_updates u ON u.asin = e.asin AND crawled_at <= rated_at
LEFT JOIN (SELECT asin, min(price) AS price FROM staged_catalog GROUP BY asin) c ON c.asin = e.asin
WHERE e.asin IS NOT NULL AND rated_at IS NOT NULL
ORDER BY crawled_at DESC, update_id DESC
