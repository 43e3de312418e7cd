, born AS (
    SELECT customer_id, month(birth_date) AS birth_month FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY name DESC NULLS LAST, neighborhood DESC NULLS LAST,
               birth_date DESC NULLS LAST) AS r
        FROM clean_customers WHERE customer_id <> ''
    ) WHERE r = 1 AND birth_date IS NOT NULL
),
days AS (
    SELECT DISTINCT customer_id, date_trunc('month', sold_at) AS month, CAST(sold_at AS DATE) AS day FROM parsed_sales
    WHERE sold_at < date_trunc('month', DATE '{as_of}')
),
months AS (
    SELECT customer_id, unnest(generate_series(CAST(MIN(month) AS TIMESTAMP),
           date_trunc('month', DATE '{as_of}') - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS month
    FROM days GROUP BY customer_id
),
visited AS (
    SELECT customer_id, month, COUNT(day) AS visits
    FROM months LEFT JOIN days USING (customer_id, month) GROUP BY ALL
),
totals AS (
    SELECT customer_id, birth_month,
           COUNT(CASE WHEN month(month) = birth_month THEN 1 END) AS birthday_months,
           CAST(SUM(CASE WHEN month(month) = birth_month THEN visits ELSE 0 END) AS BIGINT) AS birthday_visits,
           COUNT(CASE WHEN month(month) <> birth_month THEN 1 END) AS other_months,
           CAST(SUM(CASE WHEN month(month) <> birth_month THEN visits ELSE 0 END) AS BIGINT) AS other_visits
    FROM visited JOIN born USING (customer_id) GROUP BY ALL
)
SELECT *, birthday_visits / NULLIF(birthday_months, 0) AS birthday_rate, other_visits / NULLIF(other_months, 0) AS other_rate,
       birthday_visits / NULLIF(birthday_months, 0) - other_visits / NULLIF(other_months, 0) AS uplift
FROM totals
