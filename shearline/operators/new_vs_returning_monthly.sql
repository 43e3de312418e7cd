, customer_months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', sold_at) AS DATE) AS month FROM priced_sales
    WHERE sold_at IS NOT NULL AND customer_id IS NOT NULL AND customer_id <> ''
),
firsts AS (
    SELECT customer_id, month, MIN(month) OVER (PARTITION BY customer_id) AS first_month FROM customer_months
),
buyers AS (
    SELECT month AS month_start,
           CAST(COUNT(CASE WHEN month = first_month THEN 1 END) AS BIGINT) AS new_customers,
           CAST(COUNT(CASE WHEN month > first_month THEN 1 END) AS BIGINT) AS returning_customers
    FROM firsts GROUP BY 1
),
totals AS (
    SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month_start, CAST(COUNT(*) AS BIGINT) AS sales,
           CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
    FROM priced_sales WHERE sold_at IS NOT NULL GROUP BY 1
)
SELECT t.month_start, COALESCE(b.new_customers, 0) AS new_customers, COALESCE(b.returning_customers, 0) AS returning_customers,
       t.sales, t.revenue
FROM totals t LEFT JOIN buyers b ON t.month_start = b.month_start
