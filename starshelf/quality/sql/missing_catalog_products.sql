SELECT
    asin,
    (SELECT count(*) FROM staged_ratings r WHERE r.asin = m.asin) AS rating_count,
    (SELECT max(review_date) FROM staged_ratings r WHERE r.asin = m.asin) AS last_review_date,
    (SELECT count(DISTINCT l.asin) FROM listed_links l WHERE l.related_asin = m.asin)
        AS linking_products
FROM (
    (SELECT asin FROM staged_ratings UNION SELECT related_asin FROM listed_links)
    EXCEPT SELECT asin FROM staged_catalog
) m
WHERE asin <> ''
