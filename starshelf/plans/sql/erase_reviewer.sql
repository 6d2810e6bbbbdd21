WITH marked AS (
    SELECT *, user_id IN (SELECT user_id FROM erasure_requests WHERE user_id <> '') AS is_erased
    FROM staged_ratings
), counts AS (
    SELECT
        asin,
        count(*) FILTER (is_erased) AS erased_count,
        count(*) FILTER (NOT is_erased) AS staged_count
    FROM marked
    GROUP BY asin
), remaining AS (
    SELECT
        asin,
        count(*) AS review_count,
        round(100 * sum(rating) / count(*)) / 100 AS avg_rating,
        min(rating) AS min_rating,
        max(rating) AS max_rating,
        min(review_date) AS first_review_date,
        max(review_date) AS last_review_date
    FROM marked JOIN staged_catalog USING (asin)
    WHERE NOT is_erased
    GROUP BY asin
)
SELECT counts.*, coalesce(review_count, 0) AS fact_count, remaining.* EXCLUDE (asin)
FROM counts LEFT JOIN remaining USING (asin)
