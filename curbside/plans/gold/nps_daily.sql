-- Rounding is done in whole numbers, because DuckDB divides decimals as doubles.
SELECT * EXCLUDE (points, rated),
       (20000 * (promoters_cnt - detractors_cnt) + sign(promoters_cnt - detractors_cnt) * reviews_cnt)
           // (2 * reviews_cnt) / 100 AS nps_score,
       (200 * points + sign(points) * rated) // (2 * rated) / 100 AS avg_rating_1_10
FROM (
    SELECT review_ts::DATE AS review_date, truck_id, truck_name,
           count(*) AS reviews_cnt,
           count(*) FILTER (rating >= 9) AS promoters_cnt,
           count(*) FILTER (rating IN (7, 8)) AS passives_cnt,
           count(*) FILTER (rating <= 6) AS detractors_cnt,
           sum(rating) AS points,
           count(rating) AS rated
    FROM review JOIN truck USING (truck_id)
    GROUP BY ALL
)
