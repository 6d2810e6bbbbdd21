SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, asin)::INTEGER AS pos,
    asin,
    count(*) AS rating_count,
    sum(rating)::BIGINT AS rating_sum
FROM (
    SELECT
        *, time_bucket(INTERVAL 6 HOUR, rated_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM timely_ratings SEMI JOIN staged_catalog USING (asin)
)
GROUP BY window_start, asin
QUALIFY pos <= 20
