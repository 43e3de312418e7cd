, referred AS (
    SELECT DISTINCT referrer_id, customer_id FROM clean_customers
    WHERE referrer_id <> '' AND customer_id <> '' AND customer_id <> referrer_id
),
buyers AS (
    SELECT DISTINCT customer_id FROM priced_sales WHERE customer_id IS NOT NULL
)
SELECT r.referrer_id, CAST(COUNT(*) AS BIGINT) AS referred, CAST(COUNT(b.customer_id) AS BIGINT) AS buyers,
       COUNT(b.customer_id) / COUNT(*) AS conversion
FROM referred r LEFT JOIN buyers b ON b.customer_id = r.customer_id
GROUP BY r.referrer_id
