SELECT topic, partition_no, offset_no,
       '{' || concat_ws(',',
           '"EVENT_TS":"' || replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%fZ"'), '.000000', ''),
           '"TRUCK_ID":' || to_json(truck_id),
           '"EVENT_TYPE":' || to_json(event_type),
           '"AMOUNT":' || amount
       ) || '}' AS message
FROM (SELECT DISTINCT * FROM telemetry_reading)
