, distinct_customers AS (
    SELECT DISTINCT * FROM clean_customers
),
aged AS (
    SELECT *, CAST(year(DATE '{as_of}') - year(birth_date) AS BIGINT) AS age FROM distinct_customers
),
bands AS (
    SELECT CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN 'Jovem' WHEN age <= 25 THEN 'Jovem Adulto' WHEN age <= 40 THEN 'Adulto' ELSE 'Senior' END AS band, COUNT(*) AS n FROM aged WHERE age IS NOT NULL GROUP BY 1
)
SELECT CAST(COUNT(*) AS BIGINT) AS customers, AVG(CAST(age AS DOUBLE)) AS avg_age,
       (SELECT band FROM bands ORDER BY n DESC, band LIMIT 1) AS top_age_band,
       CAST(COUNT(CASE WHEN month(birth_date) = month(DATE '{as_of}') THEN 1 END) AS BIGINT) AS birthdays
FROM aged
