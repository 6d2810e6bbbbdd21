SELECT DISTINCT ON (event_id) event_id, e.asin, rating, rated_at, update_id, crawled_at, u.price
FROM live_ratings e
ANTI JOIN staged_catalog c ON c.asin = e.asin
LEFT JOIN catalog_updates u
    ON u.asin = e.asin
    AND NOT delisted
    AND crawled_at BETWEEN rated_at - INTERVAL 24 HOUR AND rated_at + INTERVAL 72 HOUR
ORDER BY crawled_at, update_id
