WITH dated AS (SELECT *, date_trunc('month', review_date)::DATE AS month_start FROM reviews)
SELECT
    m.asin,
    m.month_start,
    count(*) FILTER (r.month_start = m.month_start) AS review_count,
    round(100 * sum(rating) FILTER (r.month_start = m.month_start) / review_count) / 100
        AS avg_rating,
    count(*) AS total_count,
    round(100 * sum(rating) / count(*)) / 100 AS total_avg_rating,
    count(*) FILTER (r.month_start = m.month_start - INTERVAL 1 MONTH) AS previous_count
FROM (SELECT DISTINCT asin, month_start FROM dated) m
JOIN dated r ON r.asin = m.asin AND r.month_start <= m.month_start
GROUP BY m.asin, m.month_start
