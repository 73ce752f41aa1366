WITH cells AS (
    SELECT 'truck' AS table_name, truck_id AS id, false AS is_deleted, to_json(t) AS doc FROM truck t
    UNION ALL SELECT 'menu_item', menu_item_id, false, to_json(t) FROM menu_item t
    UNION ALL SELECT 'fleet_customer', customer_id, is_deleted, to_json(t) FROM fleet_customer t
    UNION ALL SELECT 'order_header', order_id, is_deleted, to_json(t) FROM order_header t
    UNION ALL SELECT 'order_item', order_item_id, false, to_json(t) FROM order_item t
    UNION ALL SELECT 'delivery', delivery_id, false, to_json(t) FROM delivery t
    UNION ALL SELECT 'review', review_id, is_deleted, to_json(t) FROM review t
)
SELECT table_name,
       count(*) AS rows_cnt,
       count(*) FILTER (is_deleted) AS deleted_cnt,
       sum(len([k FOR k IN json_keys(doc) IF k <> 'is_deleted' AND (doc ->> k) IS NULL]))::BIGINT
           AS null_cells,
       min(id) AS min_key,
       max(id) AS max_key
FROM cells
GROUP BY table_name
