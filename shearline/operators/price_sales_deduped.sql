, best_price AS (
    SELECT service, price FROM (
        SELECT service, price, row_number() OVER (PARTITION BY service ORDER BY created_date DESC NULLS LAST, price DESC NULLS LAST) AS r
        FROM clean_prices WHERE service IS NOT NULL
    ) WHERE r = 1
),
repriced AS (
    SELECT s.customer_id, s.sold_at, s.service, COALESCE(p.price, CAST(0 AS DECIMAL(10,2))) AS revenue
    FROM parsed_sales s LEFT JOIN best_price p ON s.service = p.service
)
SELECT CAST(row_number() OVER (ORDER BY sold_at NULLS LAST, customer_id NULLS LAST, service NULLS LAST, revenue NULLS LAST) AS BIGINT) AS sale_id,
       customer_id, sold_at, service, revenue FROM repriced
