SELECT event_ts, truck_id, event_type, amount, count(*) AS copies,
       (sum(amount) - amount)::DECIMAL(20, 2) AS excess_amount,
       min(create_time) AS first_create_time, max(create_time) AS last_create_time
FROM (SELECT DISTINCT * FROM telemetry_reading)
WHERE COLUMNS(['event_ts', 'truck_id', 'event_type', 'amount']) IS NOT NULL
GROUP BY event_ts, truck_id, event_type, amount
HAVING copies > 1
