WITH nodes AS (
    SELECT DISTINCT asin, path[1:depth] AS category_path, depth::INTEGER AS depth
    FROM (SELECT *, generate_subscripts(path, 1) AS depth FROM listed_paths)
)
SELECT
    category_path,
    depth,
    count(DISTINCT asin) AS product_count,
    count(*) AS review_count,
    round(100 * sum(rating) / count(*)) / 100 AS avg_rating
FROM nodes JOIN reviews USING (asin)
WHERE len([level FOR level IN category_path IF level <> '']) = depth
GROUP BY category_path, depth
