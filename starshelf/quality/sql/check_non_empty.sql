SELECT *, row_count > 0 AS passed FROM table_counts
