SELECT
    asin,
    count(*) AS record_count,
    count(DISTINCT (brand, title, price)) AS version_count,
    IF(count(DISTINCT [brand]) > 1, ['brand'], [])
        || IF(count(DISTINCT [price]) > 1, ['price'], [])
        || IF(count(DISTINCT [title]) > 1, ['title'], []) AS differing_fields,
    (count(*) - 1) * (SELECT count(*) FROM staged_ratings r WHERE r.asin = c.asin)
        AS surplus_reviews
FROM staged_catalog c
WHERE asin IS NOT NULL
GROUP BY asin
HAVING count(*) > 1
