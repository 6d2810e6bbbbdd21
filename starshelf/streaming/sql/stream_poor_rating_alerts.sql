SELECT event_id, asin, lag(rated_at, 2) OVER in_order AS run_start, rated_at AS alerted_at
FROM timely_ratings
WINDOW in_order AS (PARTITION BY asin ORDER BY rated_at, event_id)
QUALIFY rating <= 2
    AND lag(rating, 1) OVER in_order <= 2
    AND lag(rating, 2) OVER in_order <= 2
    AND coalesce(lag(rating, 3) OVER in_order > 2, true)
