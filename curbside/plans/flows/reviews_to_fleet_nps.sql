WITH synced AS (${review_replica_sync})
SELECT * FROM (WITH review AS (FROM synced) FROM (${fleet_nps_daily}))
ORDER BY day DESC
