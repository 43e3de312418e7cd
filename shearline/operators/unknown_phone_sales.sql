SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue,
       MIN(sold_at) AS first_sale, MAX(sold_at) AS last_sale
FROM priced_sales s
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = s.customer_id)
GROUP BY customer_id
