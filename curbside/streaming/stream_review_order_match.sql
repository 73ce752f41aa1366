SELECT review_id, review.truck_id, rating, order_id IS NOT NULL AS is_verified, order_id, order_ts
FROM review LEFT JOIN order_header
    ON order_header.customer_id = review.customer_id AND order_header.truck_id = review.truck_id
   AND order_header.is_deleted IS NOT TRUE
   AND order_ts BETWEEN review_ts - INTERVAL 72 HOURS AND review_ts
WHERE review.is_deleted IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY order_ts DESC, order_id) = 1
