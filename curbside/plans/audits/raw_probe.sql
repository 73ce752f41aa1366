SELECT coalesce(sum(copies), 0)::BIGINT AS raw_rows, max(upper_ts) AS max_event_ts
FROM (${message_fields})
WHERE starts_with(upper_ts, '2025-06')
