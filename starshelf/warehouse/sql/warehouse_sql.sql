SELECT
    brand,
    count(DISTINCT asin) AS product_count,
    count(*) AS review_count,
    round(100 * sum(rating) / count(*)) / 100 AS avg_rating
FROM reviews JOIN products USING (asin)
WHERE year(review_date) = 2014
    AND asin IN (SELECT asin FROM members WHERE product_category = 'Cook''s Pantry')
GROUP BY brand
