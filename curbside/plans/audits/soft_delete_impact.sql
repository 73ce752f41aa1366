WITH facts AS (
    SELECT truck_id, is_deleted IS TRUE AS gone, total FROM order_header
    UNION ALL BY NAME
    SELECT truck_id, is_deleted IS TRUE AS gone,
           CASE WHEN rating >= 9 THEN 1 WHEN rating <= 6 THEN -1 ELSE 0 END AS vote,
           if(gone, NULL, vote) AS live_vote
    FROM review
)
SELECT truck_id,
       count(total) FILTER (gone) AS deleted_orders,
       count(vote) FILTER (gone) AS deleted_reviews,
       coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue_all,
       coalesce(sum(total) FILTER (NOT gone), 0)::DECIMAL(20, 2) AS revenue_live,
       (20000 * sum(vote) + sign(sum(vote)) * count(vote)) // (2 * count(vote)) / 100 AS nps_all,
       (20000 * sum(live_vote) + sign(sum(live_vote)) * count(live_vote))
           // (2 * count(live_vote)) / 100 AS nps_live
FROM facts JOIN truck USING (truck_id)
GROUP BY truck_id
HAVING bool_or(gone)
