SELECT CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN 'Jovem' WHEN age <= 25 THEN 'Jovem Adulto' WHEN age <= 40 THEN 'Adulto' ELSE 'Senior' END AS age_band, CAST(COUNT(*) AS BIGINT) AS customers,
    CAST(SUM(lifetime_value) AS DECIMAL(38,2)) AS revenue, AVG(CAST(visits AS DOUBLE)) AS avg_visits
FROM customer_metrics GROUP BY 1
