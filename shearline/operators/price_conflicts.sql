SELECT service, CAST(COUNT(*) AS BIGINT) AS price_rows, CAST(COUNT(DISTINCT price) AS BIGINT) AS distinct_prices,
       MIN(price) AS min_price, MAX(price) AS max_price, MAX(created_date) AS latest_created
FROM clean_prices WHERE service IS NOT NULL GROUP BY service HAVING COUNT(*) >= 2
