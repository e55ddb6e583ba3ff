-- New-price rows except those whose new price is exactly the shifted-row text; nulls stay.
SELECT scrape_order, car_model, old_price, price_change, new_price, date_range, scraped_at
FROM new_price_feed
WHERE new_price IS DISTINCT FROM '18/11/2020'
