SELECT truck_id, ops_date,
       (row_number() OVER (PARTITION BY truck_id ORDER BY ops_date DESC))::INT AS recency,
       * EXCLUDE (truck_id, ops_date, truck_name)
FROM (${ops_daily})
QUALIFY recency <= 10
