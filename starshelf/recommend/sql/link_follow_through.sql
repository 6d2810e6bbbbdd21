WITH firsts AS (
    SELECT *
    FROM staged_ratings
    WHERE user_id <> ''
    QUALIFY row_number() OVER (PARTITION BY user_id, asin ORDER BY review_date, rating DESC) = 1
)
SELECT
    relation_type,
    count(DISTINCT (l.asin, l.related_asin)) AS link_count,
    count(a.user_id) AS exposures,
    count(*) FILTER (b.review_date > a.review_date) AS followed,
    count(*) FILTER (b.review_date > a.review_date AND b.rating > a.rating) AS rated_higher
FROM known_links l
LEFT JOIN firsts a ON a.asin = l.asin
LEFT JOIN firsts b ON b.asin = l.related_asin AND b.user_id = a.user_id
WHERE l.asin <> l.related_asin
GROUP BY relation_type
