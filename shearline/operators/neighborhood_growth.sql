, located AS (
    SELECT customer_id, neighborhood FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY name DESC NULLS LAST, neighborhood DESC NULLS LAST) AS r
        FROM clean_customers
    ) WHERE r = 1
),
firsts AS (
    SELECT customer_id, CAST(date_trunc('month', MIN(sold_at)) AS DATE) AS month_start
    FROM parsed_sales WHERE customer_id <> '' AND sold_at IS NOT NULL GROUP BY customer_id
),
monthly AS (
    SELECT month_start, neighborhood, COUNT(*) AS first_time_buyers
    FROM firsts LEFT JOIN located USING (customer_id) GROUP BY ALL
)
SELECT month_start, neighborhood, first_time_buyers,
       (SELECT CAST(SUM(e.first_time_buyers) AS BIGINT) FROM monthly e
        WHERE e.neighborhood IS NOT DISTINCT FROM m.neighborhood AND e.month_start <= m.month_start) AS buyers_to_date
FROM monthly m
