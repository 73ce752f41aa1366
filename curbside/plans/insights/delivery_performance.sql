SELECT truck_id,
       count(*) AS deliveries_cnt,
       avg(prep_time_min) AS avg_prep_min,
       list(wait ORDER BY wait)[(count(*) + 1) // 2] AS p50_wait_min,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_wait_min,
       sum(delivery_time_min) FILTER (distance_km > 0)
           / sum(distance_km) FILTER (distance_km > 0) AS min_per_km
FROM (SELECT *, prep_time_min::BIGINT + delivery_time_min AS wait FROM delivery)
JOIN order_header USING (order_id)
JOIN truck USING (truck_id)
WHERE wait IS NOT NULL AND is_deleted IS NOT TRUE
GROUP BY truck_id
