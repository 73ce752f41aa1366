WITH RECURSIVE held AS (
    SELECT DISTINCT order_id, menu_item_id AS item
    FROM order_item JOIN menu_item USING (menu_item_id) JOIN order_header USING (order_id)
    WHERE is_deleted IS NOT TRUE
),
singles AS (
    SELECT *, count(DISTINCT order_id) OVER () AS n, count(*) OVER (PARTITION BY item) AS baskets_cnt
    FROM held
),
grown AS (
    SELECT order_id, [item] AS items, n, baskets_cnt, baskets_cnt / n AS expected FROM singles
    UNION ALL
    SELECT order_id, items || [item], grown.n, count(*) OVER (PARTITION BY items, item) AS found,
           expected * singles.baskets_cnt / grown.n
    FROM grown JOIN singles USING (order_id)
    WHERE item > items[-1] AND len(items) < 4
    QUALIFY found >= 3 AND found * 2000 >= grown.n
)
SELECT DISTINCT array_to_string(items, ',') AS item_ids, len(items)::INT AS set_size, baskets_cnt,
       baskets_cnt / n / expected AS lift
FROM grown
WHERE len(items) > 1
