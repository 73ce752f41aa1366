WITH synced AS (${order_replica_sync})
SELECT * FROM (WITH order_header AS (FROM synced) FROM (${top_trucks}))
WHERE revenue_rank <= 10
ORDER BY window_days, revenue_rank
