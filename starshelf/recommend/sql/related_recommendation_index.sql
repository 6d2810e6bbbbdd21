WITH goals(asin, goal, measure, badness) AS (
    SELECT asin, 'better_selling', sales_rank::DOUBLE, sales_rank::DOUBLE FROM known
    UNION ALL SELECT asin, 'better_rated', avg_rating, -avg_rating FROM known
    UNION ALL SELECT asin, 'cheaper', price, price FROM known
)
SELECT
    a.asin,
    a.goal,
    row_number() OVER (
        PARTITION BY a.asin, a.goal ORDER BY relation_type, b.badness, b.asin
    )::INTEGER AS pos,
    relation_type,
    b.asin AS recommended_asin,
    b.measure
FROM links l
JOIN goals a ON a.asin = l.asin
JOIN goals b ON b.asin = l.related_asin AND b.goal = a.goal
WHERE b.badness < a.badness
