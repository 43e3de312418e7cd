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
),
neighborhood_totals AS (
    SELECT neighborhood, SUM(lifetime_value) AS total_value
    FROM customer_metrics WHERE neighborhood IS NOT NULL GROUP BY neighborhood
),
top_neighborhood AS (
    SELECT neighborhood FROM (
        SELECT neighborhood, total_value, 0 AS fallback FROM neighborhood_totals
        UNION ALL SELECT 'Indefinido', NULL, 1
    ) ORDER BY fallback, total_value DESC NULLS LAST, neighborhood LIMIT 1
),
slots AS (
    SELECT weekday || ' - ' || daypart AS slot, COUNT(*) AS sales FROM sales_detail GROUP BY 1
),
peak_slot AS (
    SELECT slot FROM (
        SELECT slot, sales, 0 AS fallback FROM slots UNION ALL SELECT 'Sem dados', 0, 1
    ) ORDER BY fallback, sales DESC, slot NULLS LAST LIMIT 1
),
top_referrer AS (
    SELECT label FROM (
        SELECT referrer_id, referred_count, referrer_name || ' (' || CAST(referred_count AS VARCHAR) || ' inds)' AS label,
               0 AS fallback FROM referral_summary
        UNION ALL SELECT NULL, NULL, 'Nenhum', 1
    ) ORDER BY fallback, referred_count DESC, referrer_id LIMIT 1
)
SELECT DATE '{as_of}' AS as_of,
       CAST(CAST(g.ticket_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS avg_ticket,
       p.yesterday_revenue, p.yesterday_sales, p.week_revenue, p.week_sales, p.month_revenue, p.month_sales,
       n.neighborhood AS top_neighborhood, s.slot AS peak_slot, r.label AS top_referrer,
       g.status AS goal_status, g.percent AS goal_percent, g.remaining AS goal_remaining, g.sales_needed
FROM period_totals p, goal_progress g, top_neighborhood n, peak_slot s, top_referrer r
