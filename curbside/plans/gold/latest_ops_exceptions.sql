SELECT *, (row_number() OVER (PARTITION BY truck_id ORDER BY day DESC))::INT AS recency
FROM (${ops_exceptions})
QUALIFY recency <= 20
