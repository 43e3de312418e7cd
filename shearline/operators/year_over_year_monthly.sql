, monthly AS (
    SELECT CAST(year(sold_at) AS INTEGER) AS year, CAST(month(sold_at) AS INTEGER) AS month,
           CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
    FROM priced_sales WHERE sold_at IS NOT NULL GROUP BY 1, 2
)
SELECT m.year, m.month, m.revenue, p.revenue AS prior_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM monthly m LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
