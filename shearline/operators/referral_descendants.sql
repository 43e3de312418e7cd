, edges AS (
    SELECT DISTINCT customer_id AS child, referrer_id AS parent FROM clean_customers
    WHERE customer_id IS NOT NULL AND customer_id <> '' AND referrer_id IS NOT NULL AND referrer_id <> ''
      AND customer_id <> referrer_id
),
walk(ancestor, descendant, depth) AS (
    SELECT parent, child, 1 FROM edges
    UNION
    SELECT w.ancestor, e.child, w.depth + 1 FROM walk w JOIN edges e ON e.parent = w.descendant
    WHERE e.child <> w.ancestor AND w.depth < (SELECT COUNT(*) FROM edges)
),
closest AS (
    SELECT ancestor, descendant, MIN(depth) AS depth FROM walk GROUP BY 1, 2
),
spend AS (
    SELECT customer_id, SUM(revenue) AS revenue FROM priced_sales WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT c.ancestor AS referrer_id, CAST(COUNT(*) AS BIGINT) AS descendants, CAST(MAX(c.depth) AS INTEGER) AS max_depth,
       CAST(COALESCE(SUM(s.revenue), 0) AS DECIMAL(38,2)) AS descendants_revenue
FROM closest c LEFT JOIN spend s ON s.customer_id = c.descendant
GROUP BY c.ancestor
