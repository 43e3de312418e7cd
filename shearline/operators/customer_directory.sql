SELECT customer_id, name FROM customer_directory
