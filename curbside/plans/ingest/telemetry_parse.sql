SELECT CASE WHEN regexp_full_match(ts_text,
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN TRY_CAST(regexp_extract(ts_text, '.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
       END AS event_ts,
       truck_id, event_type,
       TRY_CAST(amount_text AS DECIMAL(10, 2)) AS amount,
       topic, partition_no, offset_no, create_time
FROM (${message_fields})
