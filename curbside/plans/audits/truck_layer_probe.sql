SELECT truck_id, truck_name, count(event_ts) AS rows_cnt,
       min(event_ts) AS min_ts, max(event_ts) AS max_ts
FROM truck
LEFT JOIN (FROM telemetry_reading WHERE event_ts::DATE BETWEEN '2025-06-23' AND '2025-06-29')
    USING (truck_id)
GROUP BY ALL
