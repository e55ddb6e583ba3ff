-- Each distinct day/month/year date text, parsed (one- or two-digit day and month), with its ISO text.
WITH texts AS (SELECT DISTINCT date_range FROM new_price_feed WHERE date_range IS NOT NULL),
parsed AS (
  SELECT date_range,
         CASE WHEN regexp_full_match(date_range, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN TRY_CAST(split_part(date_range, '/', 3) || '-' || lpad(split_part(date_range, '/', 2), 2, '0')
                            || '-' || lpad(split_part(date_range, '/', 1), 2, '0') AS DATE)
         END AS parsed
  FROM texts
)
SELECT date_range, parsed, strftime(parsed, '%Y-%m-%d') AS iso FROM parsed
