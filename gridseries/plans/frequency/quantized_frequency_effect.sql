-- Deadband time and firm response per day, before and after rounding to 1/32 Hz.
WITH rounded AS (
    SELECT *, round_even(f * 32, 0) / 32 - 50 AS q,
        CASE WHEN q <= -0.5 THEN 100 WHEN q <= -0.015 THEN -206.19 * q - 3.0928 WHEN q >= 0.5 THEN -100
             WHEN q > 0.015 THEN -206.19 * q + 3.0928 ELSE 0 END AS rounded_percent
    FROM $sample_responses
)
SELECT area_id, dtm::DATE AS calendar_date, count(*) AS samples,
    count(*) FILTER (abs(delta_freq) <= 0.015) AS deadband_samples,
    count(*) FILTER (abs(q) <= 0.015) AS deadband_samples_quantized,
    avg(disp_ffr_percent) AS ffr_percent_mean, avg(rounded_percent) AS ffr_percent_mean_quantized,
    max(abs(disp_ffr_percent - rounded_percent)) AS ffr_percent_max_error
FROM rounded
GROUP BY ALL
