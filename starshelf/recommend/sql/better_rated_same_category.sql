SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY b.avg_rating DESC, b.review_count DESC,
            p.price NULLS FIRST, p.asin, p.brand, p.title NULLS FIRST
    ) AS pos,
    b.avg_rating,
    b.review_count,
    p.*
FROM product_requests q
JOIN peers ON peers.asin = q.asin
JOIN products p ON p.asin = peer
JOIN known a ON a.asin = q.asin
JOIN known b ON b.asin = peer
WHERE b.avg_rating > a.avg_rating
