SELECT CAST(year(sold_at) AS INTEGER) AS year, CAST(month(sold_at) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(*) AS avg_ticket
FROM priced_sales WHERE sold_at IS NOT NULL GROUP BY 1, 2
