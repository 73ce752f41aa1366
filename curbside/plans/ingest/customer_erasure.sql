WITH cells (customer_id, table_name, filled) AS (
    SELECT customer_id, 'fleet_customer', list_count([full_name, email, phone]) FROM fleet_customer
    UNION ALL SELECT customer_id, 'order_header', 1 FROM order_header
    UNION ALL SELECT customer_id, 'order_change', 1 FROM order_change
    UNION ALL SELECT customer_id, 'order_request', 1 FROM order_request
    UNION ALL SELECT customer_id, 'review', list_count([customer_id, review_text]) FROM review
    UNION ALL
    SELECT customer_id, 'review_change', list_count([customer_id, review_text]) FROM review_change
)
SELECT customer_id, table_name, count(*) AS rows_cnt, sum(filled)::BIGINT AS cleared_cells
FROM cells SEMI JOIN (FROM fleet_customer WHERE is_deleted) USING (customer_id)
GROUP BY ALL
