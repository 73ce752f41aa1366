SELECT order_id, truck_id, order_ts, total, event_ts AS fridge_ts, amount AS fridge_temp_c
FROM order_header JOIN telemetry_reading USING (truck_id)
WHERE is_deleted IS NOT TRUE AND event_type = 'FRIDGE_TEMP_C' AND amount IS NOT NULL
  AND event_ts BETWEEN order_ts - INTERVAL 2 HOURS AND order_ts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, amount DESC) = 1
    AND amount > 8
