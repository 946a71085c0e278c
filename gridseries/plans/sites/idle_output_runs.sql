-- Unbroken half-hourly runs of output in the idle band.
WITH marked AS (
    SELECT *, CASE WHEN lag(idle) OVER w AND ts = lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM (SELECT *, battery_output BETWEEN 0.022 AND 0.03 AS idle FROM $prepare_base WHERE dataset = 'train')
    WINDOW w AS (PARTITION BY site_id ORDER BY ts)
)
SELECT site_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS slots, avg(battery_output) AS mean_output
FROM (SELECT *, sum(opens) OVER (PARTITION BY site_id ORDER BY ts) AS run FROM marked WHERE idle)
GROUP BY site_id, run
