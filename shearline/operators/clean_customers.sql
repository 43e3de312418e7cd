SELECT customer_id, name, birth_date, neighborhood, referred_flag, referrer_id FROM clean_customers
