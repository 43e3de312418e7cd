, latest_prices AS (
    SELECT service, price FROM (
        SELECT *, row_number() OVER (PARTITION BY service ORDER BY created_date DESC NULLS LAST, price DESC NULLS LAST) AS r
        FROM clean_prices WHERE service IS NOT NULL
    ) WHERE r = 1
)
SELECT customer_id, sold_at, s.service, COUNT(*) AS entries,
       CAST(SUM(COALESCE(price, 0)) - MAX(COALESCE(price, 0)) AS DECIMAL(38,2)) AS extra_revenue,
       CAST(sold_at AS TIME) <> TIME '00:00:00' AS timed
FROM parsed_sales s LEFT JOIN latest_prices p ON s.service = p.service
WHERE sold_at IS NOT NULL GROUP BY customer_id, sold_at, s.service HAVING COUNT(*) > 1
