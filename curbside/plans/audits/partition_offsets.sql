SELECT topic, partition_no,
       count(*) AS messages_cnt, min(offset_no) AS first_offset, max(offset_no) AS latest_offset,
       first(create_time ORDER BY offset_no DESC) AS latest_create_time,
       stored_offset,
       count(*) FILTER (stored_offset IS NULL OR offset_no > stored_offset) AS backlog_cnt
FROM (SELECT DISTINCT * FROM telemetry_message)
LEFT JOIN (
    SELECT topic, partition_no, max(offset_no) AS stored_offset FROM telemetry_reading GROUP BY ALL
) USING (topic, partition_no)
GROUP BY ALL
