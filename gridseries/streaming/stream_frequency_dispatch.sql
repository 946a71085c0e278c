-- Half-hourly frequency statistics and dispatch.
SELECT area_id, ts, count(*) AS samples, avg(f) AS f_mean, min(f) AS f_min, max(f) AS f_max, stddev_samp(f) AS f_std,
    sum(disp_ffr_percent) / 1800 / 100 * 32 AS disp_ffr_mw,
    sum(disp_dcl_percent) / 1800 / 100 * 32 AS disp_dcl_mw,
    sum(disp_dch_percent) / 1800 / 100 * 32 AS disp_dch_mw
FROM $sample_responses
GROUP BY area_id, ts
