SELECT
    year(review_date)::INTEGER AS review_year,
    month(review_date)::INTEGER AS review_month,
    count(*) AS staged_count,
    count(*) FILTER (records = 0) AS dropped_count,
    sum(greatest(records - 1, 0))::BIGINT AS extra_count,
    sum(records)::BIGINT AS fact_count
FROM (
    SELECT *, (SELECT count(*) FROM staged_catalog c WHERE c.asin = r.asin) AS records
    FROM staged_ratings r
)
GROUP BY ALL
