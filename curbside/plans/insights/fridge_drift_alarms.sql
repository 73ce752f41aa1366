WITH RECURSIVE steps AS MATERIALIZED (
    SELECT truck_id, event_ts, amount,
           row_number() OVER (PARTITION BY truck_id
                              ORDER BY event_ts, topic, partition_no, offset_no) AS step_no
    FROM (SELECT DISTINCT * FROM telemetry_reading)
    WHERE event_type = 'FRIDGE_TEMP_C' AND event_ts IS NOT NULL AND amount IS NOT NULL
),
scored AS (
    SELECT truck_id, 0::BIGINT AS step_no, NULL::TIMESTAMP AS event_ts, 0::DECIMAL(20, 2) AS score
    FROM truck
    UNION ALL
    SELECT steps.truck_id, steps.step_no, steps.event_ts,
           greatest(if(score > 20, 0, score) + amount - 6, 0)
    FROM scored JOIN steps ON steps.truck_id = scored.truck_id AND steps.step_no = scored.step_no + 1
)
SELECT truck_id, row_number() OVER alarms AS alarm_no, event_ts AS alarm_ts, score,
       step_no - lag(step_no, 1, 0) OVER alarms AS readings_since
FROM scored
WHERE score > 20
WINDOW alarms AS (PARTITION BY truck_id ORDER BY step_no)
