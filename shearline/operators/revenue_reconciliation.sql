, flagged AS (
    SELECT revenue, customer_id IS NOT NULL AND EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = s.customer_id) AS known
    FROM priced_sales s
),
split AS (
    SELECT CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,2)) AS total_revenue,
           CAST(COALESCE(SUM(CASE WHEN known THEN revenue END), 0) AS DECIMAL(38,2)) AS matched_revenue,
           CAST(COALESCE(SUM(CASE WHEN NOT known THEN revenue END), 0) AS DECIMAL(38,2)) AS unmatched_revenue
    FROM flagged
),
mart AS (
    SELECT CAST(COALESCE(SUM(lifetime_value), 0) AS DECIMAL(38,2)) AS mart_revenue FROM customer_metrics
)
SELECT total_revenue, matched_revenue, unmatched_revenue, mart_revenue,
       CAST(mart_revenue - matched_revenue AS DECIMAL(38,2)) AS inflation
FROM split, mart
