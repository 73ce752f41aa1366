WITH synced AS (${order_replica_sync}),
earlier AS (${exec_scorecard}),
later AS (
    WITH order_header AS (FROM synced)
    FROM (${exec_scorecard}) WHERE day >= DATE '2025-07-03' - 90
)
SELECT day, truck_id,
       CASE WHEN later.revenue IS NULL THEN 'dropped'
            WHEN earlier.revenue IS NULL THEN 'added'
            ELSE 'restated' END AS change_kind,
       earlier.orders_cnt AS old_orders, earlier.revenue AS old_revenue,
       later.orders_cnt AS new_orders, later.revenue AS new_revenue
FROM earlier FULL JOIN later USING (day, truck_id)
WHERE old_orders IS DISTINCT FROM new_orders OR old_revenue IS DISTINCT FROM new_revenue
