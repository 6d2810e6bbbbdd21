WITH better AS (
    SELECT a.asin, b.asin AS recommended_asin, b.avg_rating
    FROM links l JOIN known a ON a.asin = l.asin JOIN known b ON b.asin = l.related_asin
    WHERE b.avg_rating > a.avg_rating
)
SELECT DISTINCT ON (event_id) event_id, user_id, asin, recommended_asin, avg_rating
FROM live_ratings LEFT JOIN better USING (asin)
WHERE rating <= 2
ORDER BY avg_rating DESC, recommended_asin
