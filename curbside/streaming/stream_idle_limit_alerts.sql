SELECT truck_id, day, min(event_ts) AS crossed_at,
       arg_min(so_far, event_ts)::DECIMAL(20, 2) AS idle_minutes
FROM (
    SELECT truck_id, event_ts, event_ts::DATE AS day,
           sum(amount) OVER (PARTITION BY truck_id, day ORDER BY event_ts) AS so_far
    FROM (SELECT DISTINCT * FROM telemetry_reading) JOIN truck USING (truck_id)
    WHERE event_type = 'IDLE_MIN' AND event_ts IS NOT NULL AND amount IS NOT NULL
)
WHERE so_far > 240
GROUP BY ALL
