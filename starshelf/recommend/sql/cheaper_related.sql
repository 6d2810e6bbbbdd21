SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY relation_type, p.price, p.asin, p.brand, p.title NULLS FIRST
    ) AS pos,
    relation_type,
    p.*
FROM product_requests q
JOIN products requested ON requested.asin = q.asin
JOIN links l ON l.asin = q.asin
JOIN products p ON p.asin = l.related_asin
WHERE p.price < requested.price
