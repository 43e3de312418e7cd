, bought AS (
    SELECT DISTINCT customer_id, CAST(sold_at AS DATE) AS day, service FROM parsed_sales
    WHERE sold_at IS NOT NULL AND service IS NOT NULL AND customer_id NOT IN ('', '10900000000')
),
held AS (SELECT service, COUNT(*) AS n FROM bought GROUP BY service),
pairs AS (
    SELECT a.service AS service_a, b.service AS service_b, COUNT(*) AS baskets
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.day = b.day AND a.service < b.service GROUP BY ALL
)
SELECT service_a, service_b, baskets, baskets / a.n AS share_a, baskets / b.n AS share_b,
       baskets / a.n / (b.n / (SELECT COUNT(DISTINCT (customer_id, day)) FROM bought)) AS lift
FROM pairs JOIN held a ON service_a = a.service JOIN held b ON service_b = b.service
