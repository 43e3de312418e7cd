SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS signup_rows,
       CAST(COUNT(DISTINCT (name, birth_date, neighborhood, referred_flag, referrer_id)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(DISTINCT name) AS BIGINT) AS names
FROM clean_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) >= 2
