WITH
reviewers AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS size
    FROM (SELECT DISTINCT asin, user_id FROM reviews WHERE user_id <> '')
),
pairs AS (
    SELECT
        a.asin,
        b.asin AS other_asin,
        count(*) AS shared_reviewers,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM reviewers a JOIN reviewers b ON a.user_id = b.user_id AND a.asin <> b.asin
    GROUP BY a.asin, b.asin, a.size, b.size
    HAVING count(*) >= 2
)
SELECT
    asin,
    row_number() OVER (
        PARTITION BY asin ORDER BY similarity DESC, shared_reviewers DESC, other_asin
    )::INTEGER AS pos,
    * EXCLUDE (asin)
FROM pairs
QUALIFY pos <= 20
