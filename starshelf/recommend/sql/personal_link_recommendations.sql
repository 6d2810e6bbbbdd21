SELECT
    liked.user_id,
    row_number() OVER (
        PARTITION BY liked.user_id ORDER BY count(*) DESC, related_asin
    )::INTEGER AS pos,
    related_asin AS asin,
    count(*) AS votes
FROM (SELECT DISTINCT user_id, asin FROM reviews WHERE user_id <> '' AND rating >= 4) liked
JOIN known_links l ON l.asin = liked.asin AND relation_type = 'also_bought'
ANTI JOIN reviews r ON r.user_id = liked.user_id AND r.asin = related_asin
GROUP BY liked.user_id, related_asin
QUALIFY pos <= 10
