-- Null count of every column of every raw feed.
SELECT 'new_price_feed' AS table_name, 'scrape_order' AS column_name, CAST(count(*) - count(scrape_order) AS BIGINT) AS nulls FROM new_price_feed
UNION ALL SELECT 'new_price_feed' AS table_name, 'car_model' AS column_name, CAST(count(*) - count(car_model) AS BIGINT) AS nulls FROM new_price_feed
UNION ALL SELECT 'new_price_feed' AS table_name, 'old_price' AS column_name, CAST(count(*) - count(old_price) AS BIGINT) AS nulls FROM new_price_feed
UNION ALL SELECT 'new_price_feed' AS table_name, 'price_change' AS column_name, CAST(count(*) - count(price_change) AS BIGINT) AS nulls FROM new_price_feed
UNION ALL SELECT 'new_price_feed' AS table_name, 'new_price' AS column_name, CAST(count(*) - count(new_price) AS BIGINT) AS nulls FROM new_price_feed
UNION ALL SELECT 'new_price_feed' AS table_name, 'date_range' AS column_name, CAST(count(*) - count(date_range) AS BIGINT) AS nulls FROM new_price_feed
UNION ALL SELECT 'new_price_feed' AS table_name, 'scraped_at' AS column_name, CAST(count(*) - count(scraped_at) AS BIGINT) AS nulls FROM new_price_feed
UNION ALL SELECT 'used_price_feed' AS table_name, 'scrape_order' AS column_name, CAST(count(*) - count(scrape_order) AS BIGINT) AS nulls FROM used_price_feed
UNION ALL SELECT 'used_price_feed' AS table_name, 'car_model' AS column_name, CAST(count(*) - count(car_model) AS BIGINT) AS nulls FROM used_price_feed
UNION ALL SELECT 'used_price_feed' AS table_name, 'month_year' AS column_name, CAST(count(*) - count(month_year) AS BIGINT) AS nulls FROM used_price_feed
UNION ALL SELECT 'used_price_feed' AS table_name, 'average_price' AS column_name, CAST(count(*) - count(average_price) AS BIGINT) AS nulls FROM used_price_feed
UNION ALL SELECT 'used_price_feed' AS table_name, 'minimum_price' AS column_name, CAST(count(*) - count(minimum_price) AS BIGINT) AS nulls FROM used_price_feed
UNION ALL SELECT 'used_price_feed' AS table_name, 'maximum_price' AS column_name, CAST(count(*) - count(maximum_price) AS BIGINT) AS nulls FROM used_price_feed
UNION ALL SELECT 'used_price_feed' AS table_name, 'scraped_at' AS column_name, CAST(count(*) - count(scraped_at) AS BIGINT) AS nulls FROM used_price_feed
UNION ALL SELECT 'car_listings' AS table_name, 'id' AS column_name, CAST(count(*) - count(id) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'price' AS column_name, CAST(count(*) - count(price) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'levy' AS column_name, CAST(count(*) - count(levy) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'manufacturer' AS column_name, CAST(count(*) - count(manufacturer) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'model' AS column_name, CAST(count(*) - count(model) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'prod_year' AS column_name, CAST(count(*) - count(prod_year) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'category' AS column_name, CAST(count(*) - count(category) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'leather_interior' AS column_name, CAST(count(*) - count(leather_interior) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'fuel_type' AS column_name, CAST(count(*) - count(fuel_type) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'engine_volume' AS column_name, CAST(count(*) - count(engine_volume) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'mileage' AS column_name, CAST(count(*) - count(mileage) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'cylinders' AS column_name, CAST(count(*) - count(cylinders) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'gear_box_type' AS column_name, CAST(count(*) - count(gear_box_type) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'drive_wheels' AS column_name, CAST(count(*) - count(drive_wheels) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'doors' AS column_name, CAST(count(*) - count(doors) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'wheel' AS column_name, CAST(count(*) - count(wheel) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'color' AS column_name, CAST(count(*) - count(color) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'car_listings' AS table_name, 'airbags' AS column_name, CAST(count(*) - count(airbags) AS BIGINT) AS nulls FROM car_listings
UNION ALL SELECT 'feature_changes' AS table_name, 'seq' AS column_name, CAST(count(*) - count(seq) AS BIGINT) AS nulls FROM feature_changes
UNION ALL SELECT 'feature_changes' AS table_name, 'ts' AS column_name, CAST(count(*) - count(ts) AS BIGINT) AS nulls FROM feature_changes
UNION ALL SELECT 'feature_changes' AS table_name, 'op' AS column_name, CAST(count(*) - count(op) AS BIGINT) AS nulls FROM feature_changes
UNION ALL SELECT 'feature_changes' AS table_name, 'featureid' AS column_name, CAST(count(*) - count(featureid) AS BIGINT) AS nulls FROM feature_changes
UNION ALL SELECT 'feature_changes' AS table_name, 'manufacturer' AS column_name, CAST(count(*) - count(manufacturer) AS BIGINT) AS nulls FROM feature_changes
UNION ALL SELECT 'feature_changes' AS table_name, 'model' AS column_name, CAST(count(*) - count(model) AS BIGINT) AS nulls FROM feature_changes
UNION ALL SELECT 'feature_changes' AS table_name, 'engine_volume' AS column_name, CAST(count(*) - count(engine_volume) AS BIGINT) AS nulls FROM feature_changes
UNION ALL SELECT 'feature_changes' AS table_name, 'airbags' AS column_name, CAST(count(*) - count(airbags) AS BIGINT) AS nulls FROM feature_changes
UNION ALL SELECT 'feature_changes' AS table_name, 'interior' AS column_name, CAST(count(*) - count(interior) AS BIGINT) AS nulls FROM feature_changes
UNION ALL SELECT 'feature_changes' AS table_name, 'color' AS column_name, CAST(count(*) - count(color) AS BIGINT) AS nulls FROM feature_changes
UNION ALL SELECT 'feature_changes' AS table_name, 'fuel_type' AS column_name, CAST(count(*) - count(fuel_type) AS BIGINT) AS nulls FROM feature_changes
UNION ALL SELECT 'feature_snapshots' AS table_name, 'snapshot_ts' AS column_name, CAST(count(*) - count(snapshot_ts) AS BIGINT) AS nulls FROM feature_snapshots
UNION ALL SELECT 'feature_snapshots' AS table_name, 'featureid' AS column_name, CAST(count(*) - count(featureid) AS BIGINT) AS nulls FROM feature_snapshots
UNION ALL SELECT 'feature_snapshots' AS table_name, 'manufacturer' AS column_name, CAST(count(*) - count(manufacturer) AS BIGINT) AS nulls FROM feature_snapshots
UNION ALL SELECT 'feature_snapshots' AS table_name, 'model' AS column_name, CAST(count(*) - count(model) AS BIGINT) AS nulls FROM feature_snapshots
UNION ALL SELECT 'feature_snapshots' AS table_name, 'engine_volume' AS column_name, CAST(count(*) - count(engine_volume) AS BIGINT) AS nulls FROM feature_snapshots
UNION ALL SELECT 'feature_snapshots' AS table_name, 'airbags' AS column_name, CAST(count(*) - count(airbags) AS BIGINT) AS nulls FROM feature_snapshots
UNION ALL SELECT 'feature_snapshots' AS table_name, 'interior' AS column_name, CAST(count(*) - count(interior) AS BIGINT) AS nulls FROM feature_snapshots
UNION ALL SELECT 'feature_snapshots' AS table_name, 'color' AS column_name, CAST(count(*) - count(color) AS BIGINT) AS nulls FROM feature_snapshots
UNION ALL SELECT 'feature_snapshots' AS table_name, 'fuel_type' AS column_name, CAST(count(*) - count(fuel_type) AS BIGINT) AS nulls FROM feature_snapshots
