SELECT
    a.asin,
    row_number() OVER (
        PARTITION BY a.asin
        ORDER BY b.avg_rating DESC, b.review_count DESC, b.price NULLS FIRST, b.asin
    )::INTEGER AS pos,
    b.asin AS recommended_asin,
    b.avg_rating,
    b.review_count
FROM peers JOIN known a ON a.asin = peers.asin JOIN known b ON b.asin = peer
WHERE b.avg_rating > a.avg_rating
QUALIFY pos <= 20
