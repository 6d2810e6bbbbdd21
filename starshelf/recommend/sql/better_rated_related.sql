SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY relation_type, b.avg_rating DESC, b.review_count DESC,
            p.price NULLS FIRST, p.asin, p.brand, p.title NULLS FIRST
    ) AS pos,
    relation_type,
    b.avg_rating,
    p.*
FROM product_requests q
JOIN products requested ON requested.asin = q.asin
JOIN links l ON l.asin = q.asin
JOIN products p ON p.asin = l.related_asin
JOIN known a ON a.asin = q.asin
JOIN known b ON b.asin = p.asin
WHERE b.avg_rating > a.avg_rating
