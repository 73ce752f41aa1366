SELECT DISTINCT * FROM telemetry_reading
UNION ALL
SELECT * FROM (${telemetry_lake_append})
