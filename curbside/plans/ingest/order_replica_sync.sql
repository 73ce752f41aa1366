SELECT *, NULL::BIGINT AS last_change_seq FROM order_header ANTI JOIN order_change USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_seq, op, changed_at), op = 'D' AS is_deleted, change_seq AS last_change_seq
FROM order_change
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1
