WITH sales AS (SELECT sales_date AS day, * EXCLUDE (sales_date, truck_name) FROM (${revenue_daily})),
ops AS (SELECT ops_date AS day, * EXCLUDE (ops_date, truck_name) FROM (${ops_daily})),
nps AS (SELECT review_date AS day, * EXCLUDE (review_date, truck_name) FROM (${nps_daily}))
SELECT day, truck_id, truck_name,
       coalesce(orders_cnt, 0) AS orders_cnt, coalesce(revenue, 0) AS revenue, avg_order_value,
       ops.* EXCLUDE (day, truck_id),
       reviews_cnt, nps_score, avg_rating_1_10
FROM sales
FULL JOIN ops USING (day, truck_id)
FULL JOIN nps USING (day, truck_id)
JOIN truck USING (truck_id)
WHERE day >= DATE '2025-06-30' - 90
