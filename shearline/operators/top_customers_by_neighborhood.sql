SELECT neighborhood, rank, customer_id, name, lifetime_value FROM (
    SELECT neighborhood, customer_id, name, lifetime_value,
           CAST(row_number() OVER (PARTITION BY neighborhood ORDER BY lifetime_value DESC NULLS LAST,
                                   customer_id NULLS LAST, name NULLS LAST) AS INTEGER) AS rank
    FROM customer_metrics WHERE neighborhood IS NOT NULL
) WHERE rank <= 3
