-- In hundredths, where doubles hold both medians exactly.
WITH centred AS (
    SELECT *, median((amount * 100)::DOUBLE) OVER (PARTITION BY truck_id, event_type) AS centre,
           abs((amount * 100)::DOUBLE - centre) AS deviation
    FROM (SELECT DISTINCT * FROM telemetry_reading)
    WHERE truck_id IS NOT NULL AND amount IS NOT NULL
      AND event_type IN ('SPEED_KMH', 'IDLE_MIN', 'FUEL_GALLONS', 'FRIDGE_TEMP_C', 'MAINT_COST')
)
SELECT topic, partition_no, offset_no, event_ts, truck_id, event_type, amount,
       centre / 100 AS median_amount, median(deviation) OVER sensor / 100 AS mad
FROM centred
WINDOW sensor AS (PARTITION BY truck_id, event_type)
QUALIFY count(*) OVER sensor >= 10 AND mad > 0 AND deviation > 8 * median(deviation) OVER sensor
