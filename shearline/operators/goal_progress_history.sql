, goals AS (
    SELECT year, month, MAX(goal) AS goal FROM clean_goals WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2
),
revenue AS (
    SELECT year(sold_at) AS year, month(sold_at) AS month, SUM(revenue) AS revenue FROM priced_sales
    WHERE sold_at IS NOT NULL GROUP BY 1, 2
),
joined AS (
    SELECT g.year, g.month, g.goal,
           CASE WHEN g.goal IS NULL THEN 'invalid' WHEN g.goal <= 0 THEN 'undefined' ELSE 'ok' END AS status,
           CAST(COALESCE(r.revenue, 0) AS DECIMAL(38,2)) AS revenue
    FROM goals g LEFT JOIN revenue r ON r.year = g.year AND r.month = g.month
)
SELECT year, month, goal, status, revenue,
       CASE WHEN status = 'ok' THEN CAST(revenue AS DOUBLE) * 100 / CAST(goal AS DOUBLE) END AS percent,
       CASE WHEN status = 'ok' THEN revenue >= goal END AS goal_met
FROM joined
