-- Large deviations grouped where they are at most ten minutes apart.
WITH marked AS (
    SELECT area_id, dtm, f, dtm > lag(dtm) OVER (PARTITION BY area_id ORDER BY dtm) + INTERVAL 10 MINUTE AS opens
    FROM $sample_responses
    WHERE abs(delta_freq) >= 0.2
)
SELECT area_id, min(dtm) AS first_dtm, max(dtm) AS last_dtm, count(*) AS samples, min(f) AS f_min, max(f) AS f_max
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY area_id ORDER BY dtm) AS episode FROM marked)
GROUP BY area_id, episode
