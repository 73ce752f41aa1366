SELECT request_id, line_no::INT AS line_no, order_id, line.order_item_id, line.menu_item_id,
       item_name AS item_name_raw, line.qty, base_price AS unit_price,
       (base_price::DECIMAL(20, 2) * line.qty)::DECIMAL(20, 2) AS line_total
FROM (
    SELECT request_id, order_id,
           unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS line_no
    FROM order_request
)
LEFT JOIN menu_item ON menu_item.menu_item_id = line.menu_item_id
