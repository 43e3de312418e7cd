SELECT 'customers' AS model, 'view' AS kind, CAST((SELECT COUNT(*) FROM clean_customers) AS BIGINT) AS rows
UNION ALL SELECT 'prices', 'view', (SELECT COUNT(*) FROM clean_prices)
UNION ALL SELECT 'goals', 'view', (SELECT COUNT(*) FROM clean_goals)
UNION ALL SELECT 'sales', 'view', (SELECT COUNT(*) FROM price_sales)
UNION ALL SELECT 'customer_metrics', 'table', (SELECT COUNT(*) FROM customer_metrics)
UNION ALL SELECT 'financial_summary', 'table', 1
UNION ALL SELECT 'sales_detail', 'table', (SELECT COUNT(*) FROM sales_detail)
UNION ALL SELECT 'referral_summary', 'table', (SELECT COUNT(*) FROM referral_summary)
