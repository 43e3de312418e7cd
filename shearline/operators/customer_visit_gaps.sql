, visit_days AS (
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
)
SELECT * FROM customer_visit_gaps
