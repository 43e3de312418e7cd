SELECT customer_id, name FROM clean_customers
WHERE customer_id <> '' AND customer_id = referrer_id
