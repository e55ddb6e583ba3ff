-- Scrape orders scraped more than 30 days after midnight of the day/month/year date they report.
WITH rows AS (SELECT DISTINCT scrape_order, date_range, scraped_at FROM new_price_feed),
parsed AS (
  SELECT scrape_order, scraped_at,
         CASE WHEN regexp_full_match(date_range, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN TRY_CAST(split_part(date_range, '/', 3) || '-' || lpad(split_part(date_range, '/', 2), 2, '0')
                            || '-' || lpad(split_part(date_range, '/', 1), 2, '0') AS DATE)
         END AS d
  FROM rows
)
SELECT scrape_order, d AS date_range, scraped_at,
       CAST(floor(date_diff('microsecond', CAST(d AS TIMESTAMP), scraped_at) / 86400000000) AS INTEGER) AS days_late
FROM parsed
WHERE d IS NOT NULL AND date_diff('microsecond', CAST(d AS TIMESTAMP), scraped_at) > 30 * 86400000000
