SELECT topic, partition_no, offset_no, create_time,
       doc IS NOT NULL AS has_content,
       CASE WHEN is_object THEN len(json_keys(doc))::INT END AS key_cnt,
       upper_ts AS event_ts_text
FROM (${message_fields}), range(copies)
