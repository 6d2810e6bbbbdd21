WITH checks(check_name, checked, violations) AS (
    SELECT 'rating_range', count(*), count(*) FILTER (rating < 1 OR rating > 5) FROM reviews
    UNION ALL
    SELECT 'user_present', count(*), count(*) FILTER (user_id = '') FROM reviews
    UNION ALL
    SELECT 'review_unique', count(*), count(*) - count(DISTINCT (user_id, asin, review_date))
    FROM reviews
    UNION ALL
    SELECT 'product_unique', count(*), count(*) - count(DISTINCT asin) FROM products
    UNION ALL
    SELECT 'asin_format', count(*), count(*) FILTER (NOT regexp_full_match(asin, '[A-Za-z0-9]{10}'))
    FROM products
    UNION ALL
    SELECT 'price_positive', count(*), count(*) FILTER (price IS NULL OR price <= 0) FROM products
    UNION ALL
    SELECT 'link_source_known', count(*), count(*) - count(k.asin)
    FROM links l LEFT JOIN known k ON k.asin = l.asin
    UNION ALL
    SELECT 'link_target_known', count(*), count(*) - count(k.asin)
    FROM links l LEFT JOIN known k ON k.asin = l.related_asin
)
SELECT *, violations = 0 AS passed FROM checks
