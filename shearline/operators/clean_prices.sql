SELECT service, created_date, price FROM clean_prices
