SELECT *, row_count > 0 AS passed
FROM table_counts
WHERE table_name LIKE '%dimension' AND table_name NOT LIKE '%category%'
