SELECT CAST(date_trunc('week', sold_at) AS DATE) AS week_start, CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM priced_sales WHERE sold_at IS NOT NULL GROUP BY 1
