SELECT *,
       item_revenue / nullif(sum(item_revenue) OVER (PARTITION BY truck_id), 0) AS revenue_share,
       dense_rank() OVER (PARTITION BY truck_id ORDER BY item_revenue DESC) AS item_rank
FROM (
    SELECT truck_id, menu_item_id, item_name,
           count(DISTINCT order_id) AS orders_cnt,
           coalesce(sum(qty), 0)::BIGINT AS units,
           sum(line_total)::DECIMAL(20, 2) AS item_revenue
    FROM order_item
    JOIN menu_item USING (menu_item_id)
    JOIN order_header USING (order_id)
    JOIN truck USING (truck_id)
    WHERE line_total IS NOT NULL AND is_deleted IS NOT TRUE
    GROUP BY ALL
)
QUALIFY item_rank <= 3
