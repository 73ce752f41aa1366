WITH telemetry_reading AS (${telemetry_parse})
SELECT * FROM (${ops_exceptions})
