, uses AS (
    SELECT customer_id AS phone_id, 1 AS s, 0 AS r, 0 AS v FROM clean_customers
    UNION ALL SELECT referrer_id, 0, 1, 0 FROM clean_customers
    UNION ALL SELECT customer_id, 0, 0, 1 FROM parsed_sales
),
phones AS (
    SELECT phone_id, CASE WHEN regexp_full_match(phone_id, '55[0-9]{10,11}') THEN phone_id[3:] ELSE phone_id END AS number,
           CAST(SUM(s) AS BIGINT) AS signup_rows, CAST(SUM(r) AS BIGINT) AS referral_rows, CAST(SUM(v) AS BIGINT) AS sales
    FROM uses WHERE phone_id <> '' GROUP BY phone_id
),
owners AS (
    SELECT number[3:] AS local, MIN(number) AS owner FROM phones
    WHERE length(number) IN (10, 11) GROUP BY ALL HAVING COUNT(DISTINCT number) = 1
)
SELECT phone_id, COALESCE(owner, number) AS person_id, signup_rows, referral_rows, sales
FROM phones LEFT JOIN owners ON length(phone_id) IN (8, 9) AND local = phone_id
