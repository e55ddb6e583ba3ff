-- Each feature's last change by (ts, seq); features whose last change is a delete are absent.
WITH changes AS (SELECT DISTINCT * FROM feature_changes),
last AS (
  SELECT featureid, arg_max(changes, (ts, seq)) AS c FROM changes GROUP BY featureid
)
SELECT featureid, c.manufacturer AS manufacturer, c.model AS model, c.engine_volume AS engine_volume,
       c.airbags AS airbags, c.interior AS interior, c.color AS color, c.fuel_type AS fuel_type,
       c.ts AS updated_at
FROM last
WHERE c.op <> 'delete'
