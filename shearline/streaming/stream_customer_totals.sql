SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, MAX(sold_at) AS last_visit
FROM priced_sales WHERE customer_id IS NOT NULL GROUP BY 1
