SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY p.price, p.asin, p.brand, p.title NULLS FIRST
    ) AS pos,
    p.*
FROM product_requests q
JOIN peers ON peers.asin = q.asin
JOIN products p ON p.asin = peer
WHERE p.price < (SELECT max(price) FROM products requested WHERE requested.asin = q.asin)
