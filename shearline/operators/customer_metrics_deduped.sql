, deduped_customers AS (
    SELECT customer_id, name, birth_date, neighborhood, referred_flag, referrer_id FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY name DESC NULLS LAST, neighborhood DESC NULLS LAST,
               birth_date DESC NULLS LAST, referred_flag DESC NULLS LAST, referrer_id DESC NULLS LAST) AS r
        FROM clean_customers WHERE customer_id IS NOT NULL
    ) WHERE r = 1
    UNION ALL
    SELECT customer_id, name, birth_date, neighborhood, referred_flag, referrer_id FROM clean_customers WHERE customer_id IS NULL
),
deduped_metrics AS (
    SELECT c.customer_id, c.name, c.neighborhood, CAST(COUNT(s.customer_id) AS BIGINT) AS visits,
           CAST(SUM(s.revenue) AS DECIMAL(38,2)) AS lifetime_value, MAX(s.sold_at) AS last_visit,
           CAST(DATE '{as_of}' - CAST(MAX(s.sold_at) AS DATE) AS BIGINT) AS days_since_last_visit,
           CAST(year(DATE '{as_of}') - year(c.birth_date) AS BIGINT) AS age
    FROM deduped_customers c LEFT JOIN priced_sales s ON c.customer_id = s.customer_id
    GROUP BY c.customer_id, c.name, c.neighborhood, c.birth_date
)
SELECT * FROM deduped_metrics
