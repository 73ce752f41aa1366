WITH ops AS (${ops_daily}),
exceptions AS (
    SELECT truck_id, ops_date, 'fridge_warm' AS exception_kind FROM ops WHERE avg_fridge_temp_c > 8
    UNION ALL SELECT truck_id, ops_date, 'excess_idle' FROM ops WHERE idle_minutes > 240
    UNION ALL SELECT truck_id, ops_date, 'high_maint_cost' FROM ops WHERE maint_cost > 500
),
runs AS (
    SELECT truck_id, exception_kind, min(ops_date) AS first_day, max(ops_date) AS last_day,
           count(*)::INT AS days_cnt
    FROM (
        SELECT *, ops_date - (rank() OVER (PARTITION BY truck_id, exception_kind
                                           ORDER BY ops_date))::INT AS run
        FROM exceptions
    )
    GROUP BY truck_id, exception_kind, run
)
SELECT runs.*, count(total) AS orders_cnt, coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue
FROM runs LEFT JOIN order_header
    ON order_header.truck_id = runs.truck_id AND order_ts::DATE BETWEEN first_day AND last_day
GROUP BY ALL
