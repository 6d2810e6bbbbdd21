SELECT
    row_number() OVER (
        ORDER BY review_count DESC, last_review_date DESC, first_review_date DESC, user_id
    ) AS pos,
    *
FROM user_stats
