WITH children(child_table, child_column, id) AS (
    SELECT 'order_header', 'truck_id', truck_id FROM order_header
    UNION ALL SELECT 'review', 'truck_id', truck_id FROM review
    UNION ALL SELECT 'telemetry_reading', 'truck_id', truck_id FROM telemetry_reading
    UNION ALL SELECT 'order_header', 'customer_id', customer_id FROM order_header
    UNION ALL SELECT 'review', 'customer_id', customer_id FROM review
    UNION ALL SELECT 'order_item', 'order_id', order_id FROM order_item
    UNION ALL SELECT 'delivery', 'order_id', order_id FROM delivery
    UNION ALL SELECT 'order_item', 'menu_item_id', menu_item_id FROM order_item
),
parents(child_column, id) AS (
    SELECT 'truck_id', truck_id FROM truck
    UNION ALL SELECT 'customer_id', customer_id FROM fleet_customer
    UNION ALL SELECT 'order_id', order_id FROM order_header
    UNION ALL SELECT 'menu_item_id', menu_item_id FROM menu_item
)
SELECT child_table, child_column,
       count(*) AS rows_cnt,
       count(*) - count(children.id) AS null_cnt,
       count(children.id) FILTER (parents.id IS NULL) AS orphan_cnt,
       count(DISTINCT children.id) FILTER (parents.id IS NULL) AS orphan_keys
FROM children LEFT JOIN parents USING (child_column, id)
GROUP BY ALL
