WITH
gaps AS (
    SELECT *, lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS previous
    FROM timely_ratings
    WHERE user_id <> ''
),
sittings AS (
    SELECT
        *,
        count(*) FILTER (rated_at > previous + INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM gaps
)
SELECT
    user_id,
    min(rated_at) AS session_start,
    max(rated_at) AS session_end,
    count(*) AS rating_count,
    count(DISTINCT asin) AS product_count,
    sum(rating)::BIGINT AS rating_sum
FROM sittings
GROUP BY user_id, sitting
