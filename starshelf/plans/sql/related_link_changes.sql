WITH
old_links AS (
    SELECT asin, relation_type, related_asin FROM listed_links SEMI JOIN latest_updates USING (asin)
),
new_links AS (
    SELECT asin, entry.key AS relation_type, unnest(entry.value) AS related_asin
    FROM (SELECT asin, unnest(map_entries(related)) AS entry FROM latest_updates WHERE NOT delisted)
)
SELECT *
FROM (
    SELECT *, 'added' AS link_change FROM (FROM new_links EXCEPT FROM old_links)
    UNION ALL
    SELECT *, 'removed' FROM (FROM old_links EXCEPT FROM new_links)
)
WHERE related_asin IS NOT NULL
