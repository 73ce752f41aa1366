SELECT review_ts::DATE AS day, count(*) AS reviews_cnt, avg(rating) AS avg_rating
FROM review
WHERE day BETWEEN '2025-04-01' AND '2025-06-30'
GROUP BY day
ORDER BY day
