SELECT topic, sent_date,
       count(*) AS readings_cnt,
       count(*) FILTER (delay < 0) AS ahead_cnt,
       count(*) FILTER (delay BETWEEN 0 AND 300000) AS timely_cnt,
       count(*) FILTER (delay > 300000 AND delay <= 3600000) AS late_cnt,
       count(*) FILTER (delay > 3600000) AS very_late_cnt,
       max(delay) AS max_delay_ms,
       count(DISTINCT (truck_id, event_ts::DATE))
           FILTER (truck_id IS NOT NULL AND event_ts::DATE < sent_date) AS restated_days
FROM (
    SELECT DISTINCT *, epoch_ms(create_time)::DATE AS sent_date,
           create_time - floor(epoch_us(event_ts) * 0.001)::BIGINT AS delay
    FROM telemetry_reading
)
WHERE delay IS NOT NULL
GROUP BY ALL
