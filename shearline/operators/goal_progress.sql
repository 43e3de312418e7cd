, month_goal_rows AS (
    SELECT COUNT(*) AS n, MAX(goal) AS goal FROM clean_goals
    WHERE month = month(DATE '{as_of}') AND year = year(DATE '{as_of}')
),
month_goal AS (
    SELECT goal, CASE WHEN n = 0 THEN 'undefined' WHEN goal IS NULL THEN 'invalid'
                      WHEN goal <= 0 THEN 'undefined' ELSE 'ok' END AS status
    FROM month_goal_rows
),
kpi_cents AS (
    SELECT month_revenue AS revenue,
           CASE WHEN revenue_count > 0
                THEN (CAST(revenue_sum * 100 AS HUGEINT) * 2 + revenue_count) // (2 * revenue_count) END AS ticket_cents
    FROM period_totals
),
goal_figures AS (
    SELECT g.goal, g.status, k.revenue, k.ticket_cents,
           (g.status = 'ok' AND k.revenue IS NOT NULL) AS usable,
           CAST(k.revenue AS DOUBLE) * 100 / CAST(g.goal AS DOUBLE) AS pct,
           CAST(GREATEST(0, g.goal - k.revenue) AS DECIMAL(38,2)) AS left_amount
    FROM month_goal g, kpi_cents k
),
goal_progress AS (
    SELECT goal, status,
           CASE WHEN usable THEN pct END AS percent,
           CASE WHEN usable THEN left_amount END AS remaining,
           CAST(CASE WHEN usable THEN (CASE WHEN ticket_cents > 0
                THEN CAST(left_amount * 100 AS HUGEINT) // ticket_cents ELSE 0 END) END AS BIGINT) AS sales_needed,
           CASE WHEN usable THEN revenue >= goal END AS goal_met,
           CASE WHEN usable THEN LEAST(pct, 100.0) END AS capped_percent,
           ticket_cents
    FROM goal_figures
)
SELECT goal, status, percent, remaining, sales_needed, goal_met, capped_percent FROM goal_progress
