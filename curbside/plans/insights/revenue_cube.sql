SELECT grouping(sales_month, order_channel, payment_method)::INT AS rolled_up,
       sales_month, order_channel, payment_method,
       count(*) AS orders_cnt,
       sum(total)::DECIMAL(20, 2) AS revenue,
       sum(tip)::DECIMAL(20, 2) AS tips,
       count(DISTINCT customer_id) AS customers_cnt,
       sum(total)::DOUBLE / count(*) AS aov
FROM (SELECT *, date_trunc('month', order_ts)::DATE AS sales_month FROM order_header)
GROUP BY CUBE (sales_month, order_channel, payment_method)
HAVING count(*) > 0
