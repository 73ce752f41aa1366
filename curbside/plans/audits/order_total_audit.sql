SELECT order_id,
       count(order_item_id) AS lines_cnt,
       coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS lines_sum,
       bool_or((line_total = unit_price::DECIMAL(20, 2) * qty) IS NOT TRUE) AS bad_lines,
       subtotal <> lines_sum AS bad_subtotal,
       tax <> round(subtotal * 0.085, 2) AS bad_tax,
       tip <> round(subtotal * if(order_channel = 'walkup', 0.05, 0.10), 2) AS bad_tip,
       total <> subtotal + tax + tip AS bad_total
FROM order_header LEFT JOIN order_item USING (order_id)
GROUP BY order_id, order_channel, subtotal, tax, tip, total
HAVING bad_lines OR bad_subtotal OR bad_tax OR bad_tip OR bad_total
