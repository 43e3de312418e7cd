, edges AS (
    SELECT DISTINCT customer_id AS child, referrer_id AS parent FROM clean_customers
    WHERE customer_id IS NOT NULL AND customer_id <> '' AND referrer_id IS NOT NULL AND referrer_id <> ''
      AND customer_id <> referrer_id
),
referred AS (SELECT DISTINCT child AS customer_id FROM edges),
roots AS (SELECT DISTINCT parent AS customer_id FROM edges WHERE parent NOT IN (SELECT customer_id FROM referred)),
walk(customer_id, generation, root_id) AS (
    SELECT customer_id, 0, customer_id FROM roots
    UNION
    SELECT e.child, w.generation + 1, w.root_id FROM walk w JOIN edges e ON e.parent = w.customer_id
    WHERE w.generation < (SELECT COUNT(*) FROM edges)
),
best AS (
    SELECT customer_id, generation, root_id FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY generation, root_id) AS r FROM walk
    ) WHERE r = 1
)
SELECT r.customer_id, CAST(b.generation AS INTEGER) AS generation, b.root_id
FROM referred r LEFT JOIN best b ON b.customer_id = r.customer_id
