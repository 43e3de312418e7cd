SELECT customer_id, name, neighborhood, age, CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN 'Jovem' WHEN age <= 25 THEN 'Jovem Adulto' WHEN age <= 40 THEN 'Adulto' ELSE 'Senior' END AS age_band FROM customer_metrics
