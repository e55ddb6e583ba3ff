-- Changes whose time is earlier than that of some lower-sequenced change of the same feature.
WITH changes AS (SELECT DISTINCT * FROM feature_changes),
scanned AS (
  SELECT *, max(ts) OVER (PARTITION BY featureid ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ts
  FROM changes
)
SELECT seq, ts, op, featureid, manufacturer, model, engine_volume, airbags, interior, color, fuel_type
FROM scanned
WHERE ts < prior_ts
