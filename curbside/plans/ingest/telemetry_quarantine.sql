SELECT topic, partition_no, offset_no,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount'
            WHEN event_ts IS NULL THEN 'no_time'
            WHEN (typed.truck_id IN (SELECT truck_id FROM truck)) IS NOT TRUE THEN 'unknown_truck'
            WHEN (typed.event_type IN ('SPEED_KMH', 'IDLE_MIN', 'FUEL_GALLONS', 'FRIDGE_TEMP_C',
                                       'MAINT_COST')) IS NOT TRUE THEN 'unknown_type'
            WHEN amount IS NULL THEN 'no_amount'
       END AS reason,
       payload
FROM (${message_fields}) JOIN (${telemetry_parse}) AS typed USING (topic, partition_no, offset_no)
WHERE reason IS NOT NULL
