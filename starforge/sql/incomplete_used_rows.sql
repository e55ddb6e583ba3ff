-- Used-price rows with a null in any column.
SELECT scrape_order, car_model, month_year, average_price, minimum_price, maximum_price, scraped_at
FROM used_price_feed
WHERE scrape_order IS NULL OR car_model IS NULL OR month_year IS NULL OR average_price IS NULL
   OR minimum_price IS NULL OR maximum_price IS NULL OR scraped_at IS NULL
