SELECT sales_date AS day, sum(orders_cnt)::BIGINT AS orders_cnt,
       sum(revenue)::DECIMAL(20, 2) AS revenue
FROM (${revenue_daily})
WHERE day >= '2025-04-01'
GROUP BY day
ORDER BY day DESC
