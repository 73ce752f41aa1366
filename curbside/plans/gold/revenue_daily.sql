SELECT order_ts::DATE AS sales_date, truck_id, truck_name,
       count(*) AS orders_cnt,
       sum(total)::DECIMAL(20, 2) AS revenue,
       sum(total)::DOUBLE / count(*) AS avg_order_value
FROM order_header JOIN truck USING (truck_id)
GROUP BY ALL
