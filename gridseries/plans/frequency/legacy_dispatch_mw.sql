-- Half-hourly dispatch under the legacy curves and block counters.
WITH percents AS (
    SELECT area_id, ts,
        CASE WHEN d <= 0.015 THEN 0 WHEN d < 0.2 THEN -27 * d + 0.4
             WHEN d < 0.5 THEN -316.7 * d + 58.3 ELSE 100 END AS dch,
        CASE WHEN d <= 0.015 THEN 0 WHEN d < 0.2 THEN -58.82 * d + 0.882
             WHEN d < 0.5 THEN -950 * d + 90 ELSE -100 END AS dmh,
        CASE WHEN d >= 0.015 THEN -540.541 * d + 8.1081 ELSE 0 END AS drh,
        CASE WHEN d <= -0.5 THEN 100 WHEN d <= -0.015 THEN -206.19 * d - 3.0928
             WHEN d <= 0.015 THEN 0 ELSE -206.19 * d + 3.0928 END AS ffr,
        date_diff('minute', min(ts) OVER (PARTITION BY area_id), ts) // 30 AS i
    FROM (SELECT area_id, ts, delta_freq AS d FROM $sample_responses)
)
SELECT area_id, ts, count(*) AS samples,
    sum(dch) / 1800 / 100 * 32 AS disp_dch_mw, sum(dmh) / 1800 / 100 * 32 AS disp_dmh_mw,
    sum(drh) / 1800 / 100 * 32 AS disp_drh_mw, sum(ffr) / 1800 / 100 * 32 AS disp_ffr_mw,
    (CASE WHEN i < 2 THEN 5 ELSE (i - 2) // 8 % 12 END)::INT AS efa_block_count,
    ((i + 6) % 8)::INT AS efa_hh_count
FROM percents
GROUP BY area_id, ts, i
