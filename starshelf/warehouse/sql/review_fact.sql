SELECT
    *,
    year(review_date)::INTEGER AS review_year,
    month(review_date)::INTEGER AS review_month,
    day(review_date)::INTEGER AS review_day
FROM reviews
