-- Row and column counts of every raw feed.
SELECT 'new_price_feed' AS table_name, CAST(count(*) AS BIGINT) AS rows, 7 AS columns FROM new_price_feed
UNION ALL SELECT 'used_price_feed', CAST(count(*) AS BIGINT), 7 FROM used_price_feed
UNION ALL SELECT 'car_listings', CAST(count(*) AS BIGINT), 18 FROM car_listings
UNION ALL SELECT 'feature_changes', CAST(count(*) AS BIGINT), 11 FROM feature_changes
UNION ALL SELECT 'feature_snapshots', CAST(count(*) AS BIGINT), 9 FROM feature_snapshots
