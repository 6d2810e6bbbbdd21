SELECT
    a.asin,
    row_number() OVER (PARTITION BY a.asin ORDER BY b.price, b.asin)::INTEGER AS pos,
    b.asin AS recommended_asin,
    b.price
FROM peers JOIN known a ON a.asin = peers.asin JOIN known b ON b.asin = peer
WHERE b.price < a.price
QUALIFY pos <= 20
