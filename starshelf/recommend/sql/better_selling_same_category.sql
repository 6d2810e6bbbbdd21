WITH answers AS (
    SELECT DISTINCT request_id, b.product_category, b.sales_rank, b.asin
    FROM product_requests q
    JOIN listed_ranks a ON a.asin = q.asin AND a.product_category <> ''
    JOIN listed_ranks b ON b.product_category = a.product_category AND b.sales_rank < a.sales_rank
    WHERE q.asin IN (SELECT asin FROM products INTERSECT SELECT asin FROM listed_categories)
)
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY product_category, sales_rank, price NULLS FIRST, asin, brand, title NULLS FIRST
    ) AS pos,
    * EXCLUDE (request_id)
FROM answers JOIN products USING (asin)
