SELECT *,
       (row_number() OVER (PARTITION BY topic, partition_no ORDER BY offset_no DESC))::INT AS tail_pos
FROM (SELECT DISTINCT * FROM telemetry_message)
QUALIFY tail_pos <= 100
