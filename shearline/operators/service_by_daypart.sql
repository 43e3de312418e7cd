SELECT daypart, service, sales, revenue, sales / SUM(sales) OVER (PARTITION BY daypart) AS share FROM (
    SELECT CASE WHEN hour(sold_at) < 12 THEN 'Manhã' WHEN hour(sold_at) < 18 THEN 'Tarde' ELSE 'Noite' END AS daypart, service, CAST(COUNT(*) AS BIGINT) AS sales,
           CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
    FROM priced_sales GROUP BY 1, 2
)
