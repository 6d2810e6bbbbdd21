WITH sides AS (
    SELECT
        asin,
        review_date >= (SELECT max(review_date) FROM reviews) - INTERVAL 89 DAY AS is_recent,
        count(*) AS n,
        sum(rating) AS stars
    FROM reviews
    GROUP BY asin, is_recent
    HAVING n >= 5
)
SELECT
    asin,
    e.n AS earlier_count,
    round(100 * e.stars / e.n) / 100 AS earlier_rating,
    r.n AS recent_count,
    round(100 * r.stars / r.n) / 100 AS recent_rating
FROM sides e JOIN sides r USING (asin)
WHERE r.is_recent AND NOT e.is_recent AND e.stars * r.n - r.stars * e.n >= e.n * r.n
