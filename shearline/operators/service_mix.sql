SELECT service, CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue,
       COUNT(*) / (SELECT COUNT(*) FROM priced_sales) AS share,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(*) AS avg_revenue
FROM priced_sales GROUP BY service
