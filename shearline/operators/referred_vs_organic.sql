SELECT referred_flag, CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM sales_detail GROUP BY 1
