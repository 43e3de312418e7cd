SELECT neighborhood, slot, sales FROM (
    SELECT neighborhood, slot, sales,
           row_number() OVER (PARTITION BY neighborhood ORDER BY sales DESC, slot) AS r
    FROM (
        SELECT customer_neighborhood AS neighborhood, weekday || ' - ' || daypart AS slot, CAST(COUNT(*) AS BIGINT) AS sales
        FROM sales_detail WHERE customer_neighborhood IS NOT NULL AND weekday IS NOT NULL GROUP BY 1, 2
    )
) WHERE r = 1
