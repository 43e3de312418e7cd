, deduped_customers AS (
    SELECT customer_id, name, birth_date, neighborhood, referred_flag, referrer_id FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY name DESC NULLS LAST, neighborhood DESC NULLS LAST,
               birth_date DESC NULLS LAST, referred_flag DESC NULLS LAST, referrer_id DESC NULLS LAST) AS r
        FROM clean_customers WHERE customer_id IS NOT NULL
    ) WHERE r = 1
    UNION ALL
    SELECT customer_id, name, birth_date, neighborhood, referred_flag, referrer_id FROM clean_customers WHERE customer_id IS NULL
),
deduped_metrics AS (
    SELECT c.customer_id, c.name, c.neighborhood, CAST(COUNT(s.customer_id) AS BIGINT) AS visits,
           CAST(SUM(s.revenue) AS DECIMAL(38,2)) AS lifetime_value, MAX(s.sold_at) AS last_visit,
           CAST(DATE '{as_of}' - CAST(MAX(s.sold_at) AS DATE) AS BIGINT) AS days_since_last_visit,
           CAST(year(DATE '{as_of}') - year(c.birth_date) AS BIGINT) AS age
    FROM deduped_customers c LEFT JOIN priced_sales s ON c.customer_id = s.customer_id
    GROUP BY c.customer_id, c.name, c.neighborhood, c.birth_date
), visit_days AS (
    SELECT DISTINCT customer_id, CAST(sold_at AS DATE) AS day FROM priced_sales
    WHERE sold_at IS NOT NULL AND customer_id IS NOT NULL AND customer_id <> ''
),
gaps AS (
    SELECT customer_id, day, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM visit_days
),
customer_visit_gaps AS (
    SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS visit_days, MIN(day) AS first_visit, MAX(day) AS last_visit,
           AVG(CAST(gap AS DOUBLE)) AS avg_gap_days, quantile_cont(CAST(gap AS DOUBLE), 0.5) AS median_gap_days
    FROM gaps GROUP BY customer_id
),
referred AS (
    SELECT referrer_id AS customer_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS referred FROM clean_customers
    WHERE referrer_id IS NOT NULL AND customer_id IS NOT NULL AND customer_id <> referrer_id GROUP BY 1
)
SELECT m.customer_id, m.name, m.neighborhood, m.visits, m.lifetime_value, m.days_since_last_visit,
       CASE WHEN m.days_since_last_visit > 30 THEN 'Sumido' WHEN m.days_since_last_visit <= 30 THEN 'Ativo' END AS status,
       CASE WHEN m.age IS NULL THEN NULL WHEN m.age < 18 THEN 'Jovem' WHEN m.age <= 25 THEN 'Jovem Adulto' WHEN m.age <= 40 THEN 'Adulto' ELSE 'Senior' END AS age_band, g.median_gap_days, COALESCE(r.referred, 0) AS referred
FROM deduped_metrics m
LEFT JOIN customer_visit_gaps g ON g.customer_id = m.customer_id
LEFT JOIN referred r ON r.customer_id = m.customer_id
WHERE m.customer_id IS NOT NULL AND m.customer_id <> ''
