SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC NULLS LAST, customer_id NULLS LAST, name NULLS LAST,
                                   neighborhood NULLS LAST, days_since_last_visit NULLS LAST) AS INTEGER) AS rank,
           customer_id, name, lifetime_value, days_since_last_visit,
           CASE WHEN days_since_last_visit > 30 THEN 'Sumido' WHEN days_since_last_visit <= 30 THEN 'Ativo' END AS status
    FROM customer_metrics
) WHERE rank <= 5
