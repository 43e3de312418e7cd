, weeks AS (
    SELECT COUNT(DISTINCT date_trunc('week', sold_at)) AS n FROM priced_sales WHERE sold_at IS NOT NULL
)
SELECT CASE dayofweek(sold_at) WHEN 0 THEN 'Domingo' WHEN 1 THEN 'Segunda' WHEN 2 THEN 'Terça' WHEN 3 THEN 'Quarta' WHEN 4 THEN 'Quinta' WHEN 5 THEN 'Sexta' WHEN 6 THEN 'Sábado' END AS weekday, CAST(hour(sold_at) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS sales,
       COUNT(*) / MAX(weeks.n) AS avg_per_week
FROM priced_sales, weeks WHERE sold_at IS NOT NULL GROUP BY 1, 2
