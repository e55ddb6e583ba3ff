-- Versions from applying the change feed as upserts: each insert or update opens a version
-- that the key's next change (by ts, then seq) closes; the opening change's seq keys it.
WITH changes AS (SELECT DISTINCT * FROM feature_changes),
ordered AS (
  SELECT *, lead(ts) OVER (PARTITION BY featureid ORDER BY ts, seq) AS next_ts FROM changes
)
SELECT seq AS dim_carid, featureid, manufacturer, model, engine_volume, airbags, interior, color, fuel_type,
       next_ts IS NULL AS current_flag, ts AS effective_timestamp, next_ts AS expired_timestamp
FROM ordered
WHERE op IN ('insert', 'update')
