SELECT referrer_id, CAST(COUNT(*) AS BIGINT) AS referred_rows, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS referred_customers
FROM clean_customers r
WHERE referrer_id <> '' AND NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = r.referrer_id)
GROUP BY referrer_id
