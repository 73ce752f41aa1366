SELECT topic, partition_no, previous + 1 AS gap_start, offset_no - 1 AS gap_end,
       offset_no - previous - 1 AS missing_cnt
FROM (
    SELECT *, lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS previous
    FROM (
        SELECT topic, partition_no, offset_no FROM telemetry_message
        UNION
        SELECT topic, partition_no, offset_no FROM telemetry_reading
    )
)
WHERE missing_cnt > 0
