SELECT customer_id, name, neighborhood, visits, lifetime_value, last_visit, days_since_last_visit
FROM customer_metrics WHERE days_since_last_visit > 30
