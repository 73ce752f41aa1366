SELECT * FROM (SELECT DISTINCT * FROM telemetry_message)
QUALIFY offset_no >= min(offset_no) FILTER (create_time >= epoch_ms(TIMESTAMP '2025-06-01'))
    OVER (PARTITION BY topic, partition_no)
