WITH markers AS (
    SELECT TIMESTAMP '2025-06-30 18:00:00' + to_seconds(10 * turn) AS event_ts, truck_id,
           event_type, amount::DECIMAL(10, 2) AS amount
    FROM truck, (
        VALUES (0, 'SPEED_KMH', 62.50), (1, 'FUEL_GALLONS', 1.25), (2, 'IDLE_MIN', 3.00),
               (3, 'FRIDGE_TEMP_C', 3.90), (4, 'MAINT_COST', 12.75)
    ) AS marker (turn, event_type, amount)
),
lake AS (FROM (${telemetry_silver_merge}) UNION ALL BY NAME FROM markers),
ordinary AS (
    SELECT doc ->> '/TRUCK_ID' AS truck_id, sum(copies) AS messages
    FROM (${message_fields})
    WHERE json_type(doc, '/TRUCK_ID') = 'VARCHAR' AND starts_with(upper_ts, '2025-06-30T18:00')
    GROUP BY 1
),
in_minute AS (
    SELECT truck_id, count(*) AS readings, min(event_ts) AS min_ts, max(event_ts) AS max_ts
    FROM lake
    WHERE date_trunc('minute', event_ts) = '2025-06-30 18:00:00'
    GROUP BY truck_id
),
history AS (SELECT DISTINCT * FROM telemetry_reading),
earlier AS (
    FROM (WITH telemetry_reading AS (FROM history) FROM (${ops_daily}))
    WHERE ops_date = '2025-06-30'
),
later AS (
    FROM (WITH telemetry_reading AS (FROM lake) FROM (${ops_daily})) WHERE ops_date = '2025-06-30'
)
SELECT truck_id, (5 + coalesce(messages, 0))::BIGINT AS raw_rows,
       readings AS silver_rows, readings AS lake_rows, min_ts, max_ts,
       earlier.idle_minutes AS idle_before, later.* EXCLUDE (ops_date, truck_id, truck_name)
FROM in_minute
JOIN later USING (truck_id)
LEFT JOIN earlier USING (truck_id)
LEFT JOIN ordinary USING (truck_id)
