SELECT *,
       (row_number() OVER (PARTITION BY truck_id
                           ORDER BY event_ts, topic, partition_no, offset_no))::INT AS event_pos
FROM (SELECT DISTINCT * FROM telemetry_reading)
WHERE truck_id IS NOT NULL AND event_ts >= '2025-06-01 18:00:00'
QUALIFY event_pos <= 10
