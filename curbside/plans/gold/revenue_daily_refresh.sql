WITH synced AS (${order_replica_sync})
SELECT * FROM (WITH order_header AS (FROM synced) FROM (${revenue_daily}))
