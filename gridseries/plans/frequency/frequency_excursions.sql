-- Runs of samples beyond 0.2 Hz on one side.
WITH sided AS (
    SELECT area_id, dtm, max(f) - 50 AS d, CASE WHEN d <= -0.2 THEN 'low' WHEN d >= 0.2 THEN 'high' END AS side
    FROM $sample_responses
    GROUP BY area_id, dtm
), marked AS (
    SELECT *, CASE WHEN side = lag(side) OVER w AND dtm <= lag(dtm) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM sided
    WINDOW w AS (PARTITION BY area_id ORDER BY dtm)
)
SELECT area_id, min(dtm) AS first_dtm, max(dtm) AS last_dtm, side, count(*) AS samples,
    arg_max(d, abs(d)) AS peak_deviation
FROM (SELECT *, sum(opens) OVER (PARTITION BY area_id ORDER BY dtm) AS run FROM marked)
WHERE side IS NOT NULL
GROUP BY area_id, run, side
