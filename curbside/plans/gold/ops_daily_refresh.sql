WITH silver AS (${telemetry_silver_merge})
SELECT * FROM (WITH telemetry_reading AS (FROM silver) FROM (${ops_daily}))
