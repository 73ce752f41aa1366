SELECT member.key AS json_key,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS messages_cnt,
       min(create_time) AS first_create_time,
       max(create_time) AS last_create_time,
       member.key IN ('EVENT_TS', 'TRUCK_ID', 'EVENT_TYPE', 'AMOUNT',
                      'event_ts', 'truck_id', 'event_type', 'amount') AS is_mapped
FROM (FROM (${message_fields}) WHERE is_object), json_each(doc) AS member
GROUP BY ALL
