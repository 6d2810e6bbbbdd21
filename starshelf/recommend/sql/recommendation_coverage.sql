WITH
linked AS (SELECT l.asin AS owner, b.* FROM links l JOIN known b ON b.asin = l.related_asin),
similar_ones AS (SELECT peers.asin AS owner, b.* FROM peers JOIN known b ON b.asin = peer),
outranked AS (
    SELECT a.asin AS owner
    FROM category_ranks a JOIN category_ranks b USING (product_category)
    WHERE b.sales_rank < a.sales_rank AND a.asin IN (SELECT asin FROM listed_categories)
)
SELECT
    asin,
    EXISTS (FROM linked b WHERE owner = a.asin AND b.sales_rank < a.sales_rank)
        AS better_selling_related,
    EXISTS (FROM linked b WHERE owner = a.asin AND b.avg_rating > a.avg_rating)
        AS better_rated_related,
    EXISTS (FROM linked b WHERE owner = a.asin AND b.price < a.price) AS cheaper_related,
    EXISTS (FROM outranked WHERE owner = a.asin) AS better_selling_category,
    EXISTS (FROM similar_ones b WHERE owner = a.asin AND b.avg_rating > a.avg_rating)
        AS better_rated_category,
    EXISTS (FROM similar_ones b WHERE owner = a.asin AND b.price < a.price) AS cheaper_category
FROM known a
