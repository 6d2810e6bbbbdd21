SELECT
    asin,
    count(*) FILTER (rating = 1) AS stars_1,
    count(*) FILTER (rating = 2) AS stars_2,
    count(*) FILTER (rating = 3) AS stars_3,
    count(*) FILTER (rating = 4) AS stars_4,
    count(*) FILTER (rating = 5) AS stars_5,
    count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS stars_other,
    median(rating) FILTER (rating BETWEEN 1 AND 5) AS median_rating
FROM reviews
GROUP BY asin
