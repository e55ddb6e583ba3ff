-- Distinct listing manufacturer texts numbered in code-point order.
SELECT manufacturer, CAST(row_number() OVER (ORDER BY manufacturer) AS INTEGER) AS position
FROM (SELECT DISTINCT manufacturer FROM car_listings WHERE manufacturer IS NOT NULL)
