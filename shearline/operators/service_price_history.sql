, per_day AS (
    SELECT service, created_date AS valid_from, price FROM (
        SELECT service, created_date, price,
               row_number() OVER (PARTITION BY service, created_date ORDER BY price DESC NULLS LAST) AS r
        FROM clean_prices WHERE service IS NOT NULL AND created_date IS NOT NULL
    ) WHERE r = 1
)
SELECT service, valid_from, lead(valid_from) OVER (PARTITION BY service ORDER BY valid_from) AS valid_to, price
FROM per_day
