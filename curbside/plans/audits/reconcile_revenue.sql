WITH layers AS (
    SELECT 'source' AS layer, order_ts::DATE AS day, 1 AS orders_cnt, total AS revenue
    FROM (${order_replica_sync}) WHERE is_deleted IS NOT TRUE
    UNION ALL SELECT 'replica', order_ts::DATE, 1, total FROM order_header
    UNION ALL SELECT 'gold', sales_date, orders_cnt, revenue FROM (${revenue_daily})
    UNION ALL SELECT 'scorecard', day, orders_cnt, revenue FROM (${exec_scorecard})
),
days AS (
    SELECT day,
           sum(if(layer = 'source', orders_cnt, 0))::BIGINT AS source_orders,
           sum(if(layer = 'source', revenue, 0))::DECIMAL(20, 2) AS source_revenue,
           sum(if(layer = 'replica', orders_cnt, 0))::BIGINT AS replica_orders,
           sum(if(layer = 'replica', revenue, 0))::DECIMAL(20, 2) AS replica_revenue,
           sum(if(layer = 'gold', orders_cnt, 0))::BIGINT AS gold_orders,
           sum(if(layer = 'gold', revenue, 0))::DECIMAL(20, 2) AS gold_revenue,
           (sum(if(layer = 'scorecard', orders_cnt, 0)) FILTER (day >= '2025-04-01'))::BIGINT
               AS scorecard_orders,
           (sum(if(layer = 'scorecard', revenue, 0)) FILTER (day >= '2025-04-01'))::DECIMAL(20, 2)
               AS scorecard_revenue
    FROM layers
    WHERE day IS NOT NULL
    GROUP BY day
)
SELECT *,
       replica_orders <> source_orders OR replica_revenue <> source_revenue AS replica_differs,
       gold_orders <> replica_orders OR gold_revenue <> replica_revenue AS gold_differs,
       (scorecard_orders <> gold_orders OR scorecard_revenue <> gold_revenue) IS TRUE
           AS scorecard_differs
FROM days
WHERE source_orders > 0 OR replica_orders > 0
