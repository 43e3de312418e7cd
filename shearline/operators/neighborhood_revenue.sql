SELECT neighborhood, customers, buyers, total_value,
       CAST(dense_rank() OVER (ORDER BY total_value DESC NULLS LAST) AS INTEGER) AS rank
FROM (
    SELECT neighborhood, CAST(COUNT(*) AS BIGINT) AS customers,
           CAST(COUNT(CASE WHEN visits > 0 THEN 1 END) AS BIGINT) AS buyers,
           CAST(SUM(lifetime_value) AS DECIMAL(38,2)) AS total_value
    FROM customer_metrics GROUP BY neighborhood
)
