WITH bought AS (
    SELECT asin, related_asin
    FROM known_links
    WHERE relation_type = 'also_bought' AND asin <> related_asin
)
SELECT
    a.asin,
    row_number() OVER (PARTITION BY a.asin ORDER BY count(*) DESC, b.related_asin)::INTEGER AS pos,
    b.related_asin AS recommended_asin,
    count(*) AS path_count
FROM bought a
JOIN bought b ON b.asin = a.related_asin AND b.related_asin <> a.asin
ANTI JOIN bought direct ON direct.asin = a.asin AND direct.related_asin = b.related_asin
GROUP BY a.asin, b.related_asin
QUALIFY pos <= 20
