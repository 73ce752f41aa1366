SELECT truck_id, truck_name, event_type, event_ts AS last_ts, amount AS last_amount
FROM telemetry_reading JOIN truck USING (truck_id)
WHERE event_ts IS NOT NULL AND amount IS NOT NULL
  AND event_type IN ('SPEED_KMH', 'IDLE_MIN', 'FUEL_GALLONS', 'FRIDGE_TEMP_C', 'MAINT_COST')
QUALIFY row_number() OVER (PARTITION BY truck_id, event_type
                           ORDER BY event_ts DESC, topic DESC, partition_no DESC, offset_no DESC) = 1
