SELECT CAST(sold_at AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS buyers
FROM priced_sales WHERE sold_at IS NOT NULL GROUP BY 1
