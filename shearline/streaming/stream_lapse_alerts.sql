, days AS (
    SELECT DISTINCT customer_id, CAST(sold_at AS DATE) AS day FROM parsed_sales WHERE customer_id <> '' AND sold_at IS NOT NULL
)
SELECT customer_id, day AS last_visit, day + 31 AS alert_date FROM days
WHERE day + 30 < (SELECT CAST(MAX(sold_at) AS DATE) FROM parsed_sales)
  AND NOT EXISTS (SELECT 1 FROM days AS n WHERE n.customer_id = days.customer_id AND n.day > days.day AND n.day <= days.day + 30)
