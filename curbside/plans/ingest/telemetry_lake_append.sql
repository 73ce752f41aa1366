SELECT * FROM (${telemetry_parse})
ANTI JOIN telemetry_reading USING (topic, partition_no, offset_no)
