WITH ranges AS (
    SELECT lower(trim(brand, ' ')) AS brand_key, asin, min(price) AS price
    FROM products
    GROUP BY ALL
)
SELECT
    brand_key,
    count(DISTINCT asin) AS product_count,
    count(*) AS review_count,
    count(DISTINCT user_id) AS reviewer_count,
    round(100 * sum(rating) / count(*)) / 100 AS avg_rating,
    (SELECT median(price) FROM ranges own WHERE own.brand_key = b.brand_key) AS median_price
FROM ranges b JOIN reviews USING (asin)
GROUP BY brand_key
