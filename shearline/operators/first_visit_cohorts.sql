, customer_months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', sold_at) AS DATE) AS month FROM priced_sales
    WHERE sold_at IS NOT NULL AND customer_id IS NOT NULL AND customer_id <> ''
),
firsts AS (
    SELECT customer_id, month, MIN(month) OVER (PARTITION BY customer_id) AS first_month FROM customer_months
),
active AS (
    SELECT first_month AS cohort_month,
           CAST(date_diff('month', first_month, month) AS INTEGER) AS months_since,
           CAST(COUNT(*) AS BIGINT) AS active
    FROM firsts GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, a.active, s.active AS cohort_size
FROM active a JOIN active s ON s.cohort_month = a.cohort_month AND s.months_since = 0
