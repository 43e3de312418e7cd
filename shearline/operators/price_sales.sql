SELECT sale_id, customer_id, sold_at, service, revenue FROM price_sales
