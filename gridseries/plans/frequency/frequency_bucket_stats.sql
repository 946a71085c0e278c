-- Statistics of deviation on each area's unbroken half-hour grid.
WITH grid AS (
    SELECT area_id,
        unnest(generate_series(time_bucket(INTERVAL 30 MINUTE, min(dtm)), max(dtm), INTERVAL 30 MINUTE)) AS ts
    FROM freq_samples
    GROUP BY area_id
), deviations AS (
    SELECT area_id, ts, delta_freq AS d, avg(delta_freq) OVER (PARTITION BY area_id, ts) AS center
    FROM $sample_responses
)
SELECT area_id, ts, count(d) AS samples, coalesce(sum(d), 0) AS delta_freq_sum, avg(d) AS delta_freq_mean,
    max(d) AS delta_freq_max, min(d) AS delta_freq_min, stddev_samp(d) AS delta_freq_std,
    CASE WHEN samples < 3 THEN NULL WHEN min(d) = max(d) THEN 0
         ELSE samples / (samples - 1) / (samples - 2) * sum(pow(d - center, 3)) / pow(stddev_samp(d), 3)
    END AS delta_freq_skew
FROM grid LEFT JOIN deviations USING (area_id, ts)
GROUP BY area_id, ts
