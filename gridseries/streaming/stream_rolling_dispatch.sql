-- Firm response over trailing windows that end on every half-hour.
SELECT area_id, window_hours, window_end, count(*) AS samples,
    sum(disp_ffr_percent) AS ffr_percent_sum, avg(disp_ffr_percent) AS ffr_percent_mean,
    min(disp_ffr_percent) AS ffr_percent_min, max(disp_ffr_percent) AS ffr_percent_max
FROM (
    SELECT *, unnest(generate_series(ts + INTERVAL 30 MINUTE, ts + to_hours(window_hours), INTERVAL 30 MINUTE))
        AS window_end
    FROM (SELECT area_id, ts, disp_ffr_percent, unnest([4, 12, 24]) AS window_hours FROM $sample_responses)
)
GROUP BY area_id, window_hours, window_end
