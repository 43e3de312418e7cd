, sale_keys AS (
    SELECT service, CAST(COUNT(*) AS BIGINT) AS sales FROM parsed_sales GROUP BY service
),
price_keys AS (
    SELECT service, COUNT(*) AS price_rows, COUNT(price) AS priced FROM clean_prices WHERE service IS NOT NULL GROUP BY service
)
SELECT s.service, s.sales, p.service IS NOT NULL AS has_price_row
FROM sale_keys s LEFT JOIN price_keys p ON s.service = p.service
WHERE COALESCE(p.priced, 0) = 0
