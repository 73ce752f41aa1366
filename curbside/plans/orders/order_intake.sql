SELECT order_id, truck_id, customer_id, order_ts, order_channel, order_status,
       quotes.* EXCLUDE (request_id, order_id, reason),
       payment_method, len(order_lines)::INT AS lines_cnt
FROM order_request JOIN (${order_totals}) AS quotes USING (request_id, order_id)
WHERE reason IS NULL AND order_id NOT IN (SELECT order_id FROM order_header)
QUALIFY request_id = min(request_id) OVER (PARTITION BY order_id)
