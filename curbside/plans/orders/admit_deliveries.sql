SELECT order_id, * EXCLUDE (order_id), false AS is_new FROM delivery
UNION ALL BY NAME
SELECT order_id, delivery_info.*, true AS is_new
FROM order_request ANTI JOIN delivery USING (order_id)
WHERE order_channel = 'delivery' AND delivery_info.delivery_id IS NOT NULL
QUALIFY request_id = min(request_id) OVER (PARTITION BY order_id)
