WITH ordered AS (
    SELECT source_system, customer_id, total, date_trunc('week', order_ts)::DATE AS week,
           min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM order_header JOIN fleet_customer USING (customer_id)
    WHERE order_ts IS NOT NULL
      AND order_header.is_deleted IS NOT TRUE AND fleet_customer.is_deleted IS NOT TRUE
),
sized AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY source_system, cohort_week) AS cohort_size
    FROM ordered
)
SELECT source_system, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       sum(total)::DECIMAL(20, 2) AS revenue,
       active_customers / cohort_size AS retention
FROM sized
GROUP BY source_system, cohort_week, weeks_since, cohort_size
