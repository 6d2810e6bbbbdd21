SELECT
    event_id,
    user_id,
    asin,
    rating,
    review_date,
    year(review_date)::INTEGER AS review_year,
    month(review_date)::INTEGER AS review_month,
    day(review_date)::INTEGER AS review_day
FROM live_ratings JOIN staged_catalog USING (asin)
