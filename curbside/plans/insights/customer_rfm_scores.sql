SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders_cnt) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (DATE '2025-06-30' - max(order_ts)::DATE)::INT AS recency_days,
           count(*) AS orders_cnt, sum(total)::DECIMAL(20, 2) AS spend
    FROM order_header JOIN fleet_customer USING (customer_id)
    WHERE order_ts < '2025-07-01'
      AND order_header.is_deleted IS NOT TRUE AND fleet_customer.is_deleted IS NOT TRUE
    GROUP BY customer_id
)
