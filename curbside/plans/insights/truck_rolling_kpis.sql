WITH facts AS (
    SELECT truck_id, order_ts::DATE AS happened, total FROM order_header
    UNION ALL BY NAME
    SELECT truck_id, review_ts::DATE AS happened,
           CASE WHEN rating >= 9 THEN 100 WHEN rating <= 6 THEN -100 ELSE 0 END AS vote
    FROM review
),
active AS (SELECT DISTINCT truck_id, happened AS day FROM facts JOIN truck USING (truck_id))
SELECT truck_id, day,
       coalesce(sum(total) FILTER (day - happened < 7), 0)::DECIMAL(20, 2) AS revenue_7d,
       coalesce(sum(total) FILTER (day - happened BETWEEN 7 AND 13), 0)::DECIMAL(20, 2)
           AS revenue_prev_7d,
       (revenue_7d - revenue_prev_7d) / nullif(revenue_prev_7d, 0) AS growth,
       count(vote) AS reviews_30d,
       avg(vote) AS nps_30d
FROM active JOIN facts USING (truck_id)
WHERE day - happened BETWEEN 0 AND 29
GROUP BY truck_id, day
