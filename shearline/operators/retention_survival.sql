, days AS (
    SELECT DISTINCT customer_id, CAST(sold_at AS DATE) AS day FROM parsed_sales
    WHERE customer_id <> '' AND sold_at < DATE '{as_of}' + 1
),
waits AS (
    SELECT list(day ORDER BY day)[1] AS first_day, list(day ORDER BY day)[2] AS second_day FROM days GROUP BY customer_id
),
lengths AS (
    SELECT COALESCE(second_day, DATE '{as_of}') - first_day AS days, second_day IS NOT NULL AS ended FROM waits
),
curve AS (
    SELECT days, (SELECT COUNT(*) FROM lengths AS l WHERE l.days >= e.days) AS at_risk, COUNT(*) AS returned
    FROM lengths AS e WHERE ended GROUP BY days
)
SELECT days, at_risk, returned,
       (SELECT product(1 - CAST(c.returned AS DOUBLE) / c.at_risk) FROM curve AS c WHERE c.days <= curve.days) AS still_away
FROM curve
