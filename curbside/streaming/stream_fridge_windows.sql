SELECT truck_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS readings_cnt, avg(amount) AS avg_temp_c, max(amount) AS max_temp_c
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM telemetry_reading
    WHERE event_type = 'FRIDGE_TEMP_C' AND COLUMNS(['event_ts', 'truck_id', 'amount']) IS NOT NULL
)
GROUP BY truck_id, window_start
HAVING count(*) >= 2 AND sum(amount) > 8 * count(*)
