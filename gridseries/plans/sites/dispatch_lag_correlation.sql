-- How each site's output follows firm-response dispatch at eleven lags.
WITH fits AS (
    SELECT site_id, lag_slots::INT AS lag_slots, count(*) AS pairs,
        pairs >= 3 AND min(battery_output) < max(battery_output) AND min(disp_ffr_mw) < max(disp_ffr_mw) AS defined,
        corr(battery_output, disp_ffr_mw) AS r, regr_slope(battery_output, disp_ffr_mw) AS b
    FROM (SELECT *, unnest(range(-2, 9)) AS lag_slots FROM $prepare_base WHERE battery_output IS NOT NULL) AS o
    JOIN $dispatch_mw AS d ON o.area_id = d.area_id AND d.ts = o.ts - to_minutes(30 * lag_slots)
    GROUP BY site_id, lag_slots
)
SELECT site_id, lag_slots, pairs, CASE WHEN defined THEN r END AS correlation, CASE WHEN defined THEN b END AS slope
FROM fits
