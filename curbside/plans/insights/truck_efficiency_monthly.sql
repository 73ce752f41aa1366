WITH facts AS (
    SELECT truck_id, order_ts AS event_ts, total FROM order_header
    UNION ALL BY NAME
    FROM telemetry_reading
)
SELECT truck_id, date_trunc('month', event_ts)::DATE AS month_start,
       count(total) AS orders_cnt,
       coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(amount) FILTER (event_type = 'FUEL_GALLONS'), 0)::DECIMAL(20, 2) AS fuel_gallons,
       coalesce(sum(amount) FILTER (event_type = 'IDLE_MIN'), 0)::DECIMAL(20, 2) AS idle_minutes,
       coalesce(sum(amount) FILTER (event_type = 'MAINT_COST'), 0)::DECIMAL(20, 2) AS maint_cost,
       (revenue - maint_cost)::DECIMAL(20, 2) AS revenue_after_maint,
       revenue / nullif(fuel_gallons, 0) AS revenue_per_gallon,
       idle_minutes / nullif(orders_cnt, 0) AS idle_per_order
FROM facts JOIN truck USING (truck_id)
WHERE event_ts IS NOT NULL
GROUP BY truck_id, month_start
