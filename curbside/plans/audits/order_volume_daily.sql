SELECT order_ts::DATE AS day, count(*) AS orders_cnt, sum(total)::DECIMAL(20, 2) AS revenue
FROM order_header
WHERE day BETWEEN '2025-04-01' AND '2025-06-30'
GROUP BY day
ORDER BY day
