WITH sums AS (
    SELECT request_id, sum(line_total)::DECIMAL(30, 2) AS subtotal, max(abs(line_total)) AS largest,
           bool_and(coalesce(qty > 0, false)) AS all_counted,
           bool_and(unit_price IS NOT NULL) AS all_priced
    FROM (${price_lines})
    GROUP BY request_id
),
quoted AS (
    SELECT request_id, order_id, subtotal,
           round(subtotal * 0.085, 2) AS tax,
           round(subtotal * if(order_channel = 'walkup', 0.05, 0.10), 2) AS tip,
           subtotal + tax + tip AS total,
           CASE WHEN order_channel IS NULL THEN 'no_channel'
                WHEN order_status IS NULL THEN 'no_status'
                WHEN all_counted IS NULL THEN 'no_lines'
                WHEN NOT all_counted THEN 'bad_quantity'
                WHEN NOT all_priced THEN 'unpriced_item'
                WHEN greatest(largest, abs(total)) >= 100000000 THEN 'amount_too_large'
           END AS reason
    FROM order_request LEFT JOIN sums USING (request_id)
)
SELECT request_id, order_id,
       if(reason IS NULL, COLUMNS(['subtotal', 'tax', 'tip', 'total']), NULL)::DECIMAL(10, 2), reason
FROM quoted
