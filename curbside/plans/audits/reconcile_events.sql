WITH typed AS (${telemetry_parse}),
layers AS (
    SELECT 'raw' AS layer, topic, partition_no FROM telemetry_message
    UNION ALL BY NAME SELECT 'typed' AS layer, * FROM typed
    UNION ALL BY NAME SELECT 'lake' AS layer, * FROM telemetry_reading
    UNION ALL BY NAME
    SELECT 'missing' AS layer, * FROM typed
    ANTI JOIN telemetry_reading USING (topic, partition_no, offset_no)
    UNION ALL BY NAME
    SELECT DISTINCT 'differing' AS layer, topic, partition_no, offset_no
    FROM typed t JOIN telemetry_reading l USING (topic, partition_no, offset_no)
    WHERE (t.event_ts, t.truck_id, t.event_type, t.amount)
        IS DISTINCT FROM (l.event_ts, l.truck_id, l.event_type, l.amount)
)
SELECT topic, partition_no,
       count(*) FILTER (layer = 'raw') AS raw_rows,
       count(*) FILTER (layer = 'typed') AS typed_rows,
       count(*) FILTER (layer = 'lake') AS lake_rows,
       lake_rows - count(DISTINCT offset_no) FILTER (layer = 'lake') AS lake_repeats,
       count(*) FILTER (layer = 'missing') AS missing_cnt,
       count(*) FILTER (layer = 'differing') AS differing_cnt,
       min(event_ts) FILTER (layer = 'typed') AS typed_min_ts,
       max(event_ts) FILTER (layer = 'typed') AS typed_max_ts,
       min(event_ts) FILTER (layer = 'lake') AS lake_min_ts,
       max(event_ts) FILTER (layer = 'lake') AS lake_max_ts
FROM layers
GROUP BY topic, partition_no
