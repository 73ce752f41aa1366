WITH marked AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY truck_id ORDER BY event_ts)
                  > INTERVAL 2 HOURS AS after_pause
    FROM telemetry_reading
    WHERE truck_id IS NOT NULL AND event_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY truck_id ORDER BY event_ts) AS shift_no
    FROM marked
)
SELECT truck_id, min(event_ts) AS shift_start, max(event_ts) AS shift_end, count(*) AS readings_cnt,
       coalesce(sum(amount) FILTER (event_type = 'IDLE_MIN'), 0)::DECIMAL(20, 2) AS idle_minutes,
       coalesce(sum(amount) FILTER (event_type = 'FUEL_GALLONS'), 0)::DECIMAL(20, 2) AS fuel_gallons
FROM numbered
GROUP BY truck_id, shift_no
