SELECT
    ['day', 'month', 'year', 'all'][1 + bit_count(grouping(review_year, review_month, review_day))]
        AS grain,
    review_year,
    review_month,
    review_day,
    count(*) AS review_count,
    count(DISTINCT user_id) AS reviewer_count,
    count(DISTINCT asin) AS product_count,
    round(100 * sum(rating) / count(*)) / 100 AS avg_rating
FROM (
    SELECT
        *,
        year(review_date)::INTEGER AS review_year,
        month(review_date)::INTEGER AS review_month,
        day(review_date)::INTEGER AS review_day
    FROM reviews
)
GROUP BY ROLLUP (review_year, review_month, review_day)
HAVING count(*) > 0
