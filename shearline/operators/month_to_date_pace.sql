, month_goal_rows AS (
    SELECT COUNT(*) AS n, MAX(goal) AS goal FROM clean_goals
    WHERE month = month(DATE '{as_of}') AND year = year(DATE '{as_of}')
),
month_goal AS (
    SELECT goal, CASE WHEN n = 0 THEN 'undefined' WHEN goal IS NULL THEN 'invalid'
                      WHEN goal <= 0 THEN 'undefined' ELSE 'ok' END AS status
    FROM month_goal_rows
),
days AS (
    SELECT CAST(d AS DATE) AS day FROM range(CAST(date_trunc('month', DATE '{as_of}') AS DATE), DATE '{as_of}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
daily AS (
    SELECT CAST(sold_at AS DATE) AS day, SUM(revenue) AS revenue FROM priced_sales GROUP BY 1
),
running AS (
    SELECT d.day, CAST(COALESCE(x.revenue, 0) AS DECIMAL(38,2)) AS revenue,
           CAST(SUM(COALESCE(x.revenue, 0)) OVER (ORDER BY d.day) AS DECIMAL(38,2)) AS cumulative
    FROM days d LEFT JOIN daily x ON d.day = x.day
)
SELECT r.day, r.revenue, r.cumulative,
       CASE WHEN g.status = 'ok' THEN CAST(g.goal AS DOUBLE) * day(r.day) / day(last_day(DATE '{as_of}')) END AS pace_target,
       CASE WHEN g.status = 'ok' THEN CAST(r.cumulative AS DOUBLE) >= CAST(g.goal AS DOUBLE) * day(r.day) / day(last_day(DATE '{as_of}')) END AS ahead
FROM running r, month_goal g
