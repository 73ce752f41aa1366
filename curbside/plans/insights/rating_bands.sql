SELECT source,
       CASE WHEN rating > 8 THEN 'great' WHEN rating IN (7, 8) THEN 'good'
            WHEN rating IN (5, 6) THEN 'average' ELSE 'poor' END AS band,
       count(*) AS reviews_cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM review
GROUP BY source, band
