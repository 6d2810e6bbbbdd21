WITH lists AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS size
    FROM (SELECT DISTINCT * FROM listed_links)
    WHERE relation_type = 'also_bought' AND related_asin IS NOT NULL
    QUALIFY size >= 5
)
SELECT
    a.asin,
    b.asin AS other_asin,
    count(*) AS shared_links,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM lists a JOIN lists b ON a.related_asin = b.related_asin AND a.asin < b.asin
GROUP BY a.asin, b.asin, a.size, b.size
HAVING similarity >= 0.6
