SELECT customer_id, name, birth_date, CAST(day(birth_date) AS INTEGER) AS birth_day
FROM clean_customers WHERE month(birth_date) = month(DATE '{as_of}')
