WITH
crawls AS (
    SELECT DISTINCT ON (asin, crawled_at)
        asin, crawled_at, delisted, IF(delisted, NULL, price) AS price
    FROM catalog_updates
    ORDER BY update_id DESC
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY asin ORDER BY crawled_at)
            - row_number() OVER (PARTITION BY asin, delisted, price ORDER BY crawled_at) AS run
    FROM crawls
)
SELECT
    asin,
    min(crawled_at) AS valid_from,
    lead(min(crawled_at)) OVER (PARTITION BY asin ORDER BY min(crawled_at)) AS valid_to,
    delisted,
    price,
    count(*) AS crawl_count
FROM runs
GROUP BY asin, delisted, price, run
