, numbered_sales AS (
    SELECT row_number() OVER () AS rid, * FROM parsed_sales
),
candidates AS (
    SELECT s.rid, p.price, row_number() OVER (PARTITION BY s.rid ORDER BY p.created_date DESC, p.price DESC NULLS LAST) AS r
    FROM numbered_sales s JOIN clean_prices p
      ON s.service = p.service AND p.created_date IS NOT NULL AND p.created_date <= CAST(s.sold_at AS DATE)
),
repriced AS (
    SELECT s.customer_id, s.sold_at, s.service, COALESCE(c.price, CAST(0 AS DECIMAL(10,2))) AS revenue
    FROM numbered_sales s LEFT JOIN candidates c ON c.rid = s.rid AND c.r = 1
)
SELECT CAST(row_number() OVER (ORDER BY sold_at NULLS LAST, customer_id NULLS LAST, service NULLS LAST, revenue NULLS LAST) AS BIGINT) AS sale_id,
       customer_id, sold_at, service, revenue FROM repriced
