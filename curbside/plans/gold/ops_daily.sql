SELECT event_ts::DATE AS ops_date, truck_id, truck_name,
       avg(amount) FILTER (event_type = 'SPEED_KMH') AS avg_speed_kmh,
       sum(if(event_type = 'IDLE_MIN', amount, 0))::DECIMAL(20, 2) AS idle_minutes,
       sum(if(event_type = 'FUEL_GALLONS', amount, 0))::DECIMAL(20, 2) AS fuel_gallons,
       avg(amount) FILTER (event_type = 'FRIDGE_TEMP_C') AS avg_fridge_temp_c,
       sum(if(event_type = 'MAINT_COST', amount, 0))::DECIMAL(20, 2) AS maint_cost
FROM telemetry_reading JOIN truck USING (truck_id)
WHERE event_ts IS NOT NULL
GROUP BY ALL
