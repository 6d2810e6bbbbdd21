WITH
-- Each rating once per catalog record of its asin.
reviews AS (
    SELECT r.* FROM staged_ratings r JOIN staged_catalog c ON c.asin = r.asin
),
-- The distinct versions of the rated asins.
products AS (
    SELECT DISTINCT asin, brand, title, price
    FROM staged_catalog
    WHERE asin IN (SELECT asin FROM staged_ratings)
),
-- Means are scaled before the division, so that an exact half stays one and rounds away from zero.
product_stats AS (
    SELECT
        asin,
        count(*) AS review_count,
        round(100 * sum(rating) / count(*)) / 100 AS avg_rating,
        min(rating) AS min_rating,
        max(rating) AS max_rating,
        min(review_date) AS first_review_date,
        max(review_date) AS last_review_date
    FROM reviews
    GROUP BY asin
),
user_stats AS (
    SELECT
        user_id,
        count(*) AS review_count,
        round(100 * sum(rating) / count(*)) / 100 AS avg_rating,
        min(rating) AS min_rating,
        max(rating) AS max_rating,
        min(review_date) AS first_review_date,
        max(review_date) AS last_review_date
    FROM reviews
    GROUP BY user_id
),

-- The catalog's collections, unnested.
listed_links AS (
    SELECT asin, unnest(entry.value) AS related_asin, entry.key AS relation_type
    FROM (SELECT asin, unnest(map_entries(related)) AS entry FROM staged_catalog)
),
listed_ranks AS (
    SELECT asin, entry.key AS product_category, entry.value AS sales_rank
    FROM (SELECT asin, unnest(map_entries(sales_ranks)) AS entry FROM staged_catalog)
),
listed_paths AS (SELECT asin, unnest(categories) AS path FROM staged_catalog),
listed_categories AS (SELECT asin, unnest(path) AS product_category FROM listed_paths),

-- The rated asins, with their records pooled.
best_ranks AS (
    SELECT asin, min(sales_rank) AS sales_rank
    FROM listed_ranks
    WHERE asin IN (SELECT asin FROM products)
    GROUP BY asin
),
known AS (
    SELECT asin, review_count, avg_rating, price, sales_rank
    FROM product_stats
    JOIN (SELECT asin, min(price) AS price FROM products GROUP BY asin) USING (asin)
    LEFT JOIN best_ranks USING (asin)
),
links AS (
    SELECT DISTINCT *
    FROM listed_links
    WHERE asin IN (SELECT asin FROM known) OR related_asin IN (SELECT asin FROM known)
),
known_links AS (
    SELECT *
    FROM links
    WHERE asin IN (SELECT asin FROM known) AND related_asin IN (SELECT asin FROM known)
),
members AS (
    SELECT DISTINCT *
    FROM listed_categories
    WHERE product_category <> '' AND asin IN (SELECT asin FROM known)
),
category_ranks AS (
    SELECT asin, product_category, min(sales_rank) AS sales_rank
    FROM listed_ranks
    WHERE product_category <> '' AND sales_rank IS NOT NULL AND asin IN (SELECT asin FROM known)
    GROUP BY ALL
),
peers AS (
    SELECT DISTINCT a.asin, b.asin AS peer FROM members a JOIN members b USING (product_category)
),

-- The delivered rating lines.
line_numbers AS (
    SELECT
        *,
        [
            -- Decimals hold 19 digits on either side of the point, where a double would round.
            try_cast(regexp_extract(
                field,
                '^[\s\v\pZ\x85\x1c-\x1f]*'
                    || '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)'
                    || '[\s\v\pZ\x85\x1c-\x1f]*$',
                1
            ) AS DECIMAL(38, 19))
            FOR field IN fields
        ] AS numbers
    FROM (SELECT *, string_split(raw_line, ',') AS fields FROM rating_lines)
),
parsed_lines AS (
    SELECT
        *,
        fields[1] AS user_id,
        fields[2] AS asin,
        try_cast(trunc(numbers[3]) AS BIGINT) AS rating,
        CASE WHEN numbers[4] >= -62135596800 AND numbers[4] < 253402300800
            THEN (DATE '1970-01-01' + floor(floor(numbers[4]) / 86400)::INTEGER)::TIMESTAMP
        END AS review_date
    FROM line_numbers
),
delivered_ratings AS (
    SELECT user_id, asin, rating, review_date
    FROM parsed_lines
    WHERE rating IS NOT NULL AND review_date IS NOT NULL
),
old_and_new_reviews AS (
    SELECT *, false AS is_new FROM reviews
    UNION ALL
    SELECT r.*, true FROM delivered_ratings r JOIN staged_catalog c ON c.asin = r.asin
),

-- The feeds.
live_ratings AS (
    SELECT DISTINCT
        * REPLACE (trunc(rating)::BIGINT AS rating), rated_at::DATE::TIMESTAMP AS review_date
    FROM rating_feed
    WHERE user_id IS NOT NULL AND asin IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
),
timely_ratings AS (
    SELECT * FROM live_ratings WHERE received_at <= rated_at + INTERVAL 48 HOUR
),
latest_updates AS (
    SELECT *
    FROM catalog_updates
    WHERE delisted OR regexp_matches(brand, '[^\s\v\pZ\x85\x1c-\x1f]')
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY crawled_at DESC, update_id DESC) = 1
),

table_counts(table_name, row_count) AS (
    SELECT 'product_review_record_fact', count(*) FROM reviews
    UNION ALL SELECT 'product_review_dimension', count(*) FROM product_stats
    UNION ALL SELECT 'user_review_dimension', count(*) FROM user_stats
    UNION ALL SELECT 'product_dimension', count(*) FROM products
    UNION ALL SELECT 'product_related_product_dimension', count(*) FROM links
    UNION ALL SELECT 'product_sales_rank_dimension', count(*) FROM best_ranks
    UNION ALL SELECT 'product_sales_rank_by_category_dimension', count(*)
        FROM listed_ranks JOIN products USING (asin)
    UNION ALL SELECT 'product_category_dimension', count(*)
        FROM listed_categories JOIN products USING (asin)
)
