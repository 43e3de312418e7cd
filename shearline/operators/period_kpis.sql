SELECT avg_ticket, yesterday_revenue, yesterday_sales, week_revenue, week_sales, month_revenue, month_sales
FROM period_totals
