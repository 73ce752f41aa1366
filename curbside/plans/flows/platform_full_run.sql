WITH silver AS (${telemetry_silver_merge}),
synced_orders AS (${order_replica_sync}),
synced_reviews AS (${review_replica_sync})
SELECT * FROM (
    WITH telemetry_reading AS (FROM silver),
    order_header AS (FROM synced_orders),
    review AS (FROM synced_reviews)
    FROM (${exec_scorecard})
)
