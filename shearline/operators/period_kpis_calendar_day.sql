SELECT avg_ticket, day_revenue AS yesterday_revenue, day_sales AS yesterday_sales,
    week_revenue, week_sales, month_revenue, month_sales
FROM period_totals
