SELECT CASE dayofweek(sold_at) WHEN 0 THEN 'Domingo' WHEN 1 THEN 'Segunda' WHEN 2 THEN 'Terça' WHEN 3 THEN 'Quarta' WHEN 4 THEN 'Quinta' WHEN 5 THEN 'Sexta' WHEN 6 THEN 'Sábado' END AS weekday, CASE WHEN hour(sold_at) < 12 THEN 'Manhã' WHEN hour(sold_at) < 18 THEN 'Tarde' ELSE 'Noite' END AS daypart,
    CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM priced_sales WHERE sold_at IS NOT NULL GROUP BY 1, 2
