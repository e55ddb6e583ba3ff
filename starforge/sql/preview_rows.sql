-- The first five new-price rows by scrape time, then scrape order.
SELECT scrape_order, car_model, old_price, price_change, new_price, date_range, scraped_at
FROM new_price_feed
ORDER BY scraped_at, scrape_order
LIMIT 5
