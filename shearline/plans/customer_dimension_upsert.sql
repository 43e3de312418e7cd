SELECT customer_id, name, birth_date, neighborhood, referred_flag, referrer_id, signup_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY name DESC NULLS LAST, neighborhood DESC NULLS LAST,
           birth_date DESC NULLS LAST, referred_flag DESC NULLS LAST, referrer_id DESC NULLS LAST) AS r,
           CAST(COUNT(*) OVER (PARTITION BY customer_id) AS BIGINT) AS signup_rows
    FROM clean_customers WHERE customer_id IS NOT NULL AND customer_id <> ''
) WHERE r = 1
