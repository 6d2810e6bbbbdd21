SELECT
    year(review_date)::INTEGER AS review_year,
    month(review_date)::INTEGER AS review_month,
    count(*) AS review_count,
    sum(rating)::BIGINT AS rating_sum,
    count(DISTINCT asin) AS product_count,
    count(DISTINCT review_date) AS day_count
FROM reviews
GROUP BY ALL
