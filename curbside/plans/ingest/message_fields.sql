-- Each distinct message with whether it is sound JSON, and its four fields as text.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM (SELECT *, count(*) AS copies FROM telemetry_message GROUP BY ALL)
),
repeating AS (
    SELECT DISTINCT topic, partition_no, offset_no, true AS repeats_key
    FROM parsed, json_tree(doc) AS node
    GROUP BY topic, partition_no, offset_no, node.parent, node.key
    HAVING count(*) > 1
),
sound AS (
    SELECT * EXCLUDE (doc), CASE WHEN repeats_key IS NULL THEN doc END AS doc
    FROM parsed LEFT JOIN repeating USING (topic, partition_no, offset_no)
)
SELECT topic, partition_no, offset_no, create_time, payload, copies, doc,
       coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
       CASE WHEN json_type(doc, '/EVENT_TS') = 'VARCHAR' THEN doc ->> '/EVENT_TS' END AS upper_ts,
       coalesce(doc ->> '/EVENT_TS', doc ->> '/event_ts') AS ts_text,
       coalesce(doc ->> '/TRUCK_ID', doc ->> '/truck_id') AS truck_id,
       coalesce(doc ->> '/EVENT_TYPE', doc ->> '/event_type') AS event_type,
       coalesce(doc ->> '/AMOUNT', doc ->> '/amount') AS amount_text
FROM sound
