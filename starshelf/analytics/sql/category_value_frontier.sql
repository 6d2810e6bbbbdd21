WITH offers AS (
    SELECT product_category, asin, price, avg_rating
    FROM members JOIN known USING (asin)
    WHERE price IS NOT NULL
)
SELECT *
FROM offers a
ANTI JOIN offers b
    ON b.product_category = a.product_category
    AND b.price <= a.price
    AND b.avg_rating >= a.avg_rating
    AND (b.price < a.price OR b.avg_rating > a.avg_rating)
