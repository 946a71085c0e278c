-- Every sample's response under each service, in percent.
SELECT area_id, dtm, f, d AS delta_freq,
    CASE WHEN d <= -0.5 THEN 100 WHEN d <= -0.2 THEN -316.7 * d - 58.3
         WHEN d <= -0.015 THEN -27 * d - 0.4 ELSE idle END AS disp_dcl_percent,
    CASE WHEN d >= 0.5 THEN -100 WHEN d >= 0.2 THEN -316.7 * d + 58.3
         WHEN d > 0.015 THEN -27 * d + 0.4 ELSE idle END AS disp_dch_percent,
    CASE WHEN d <= -0.2 THEN 100 WHEN d <= -0.1 THEN -950 * d - 90
         WHEN d <= -0.015 THEN -58.82 * d - 0.882 ELSE idle END AS disp_dml_percent,
    CASE WHEN d >= 0.2 THEN -100 WHEN d >= 0.1 THEN -950 * d + 90
         WHEN d > 0.015 THEN -58.82 * d + 0.882 ELSE idle END AS disp_dmh_percent,
    CASE WHEN d <= -0.2 THEN 100 WHEN d <= -0.015 THEN -540.541 * d - 8.1081 ELSE idle END AS disp_drl_percent,
    CASE WHEN d >= 0.2 THEN -100 WHEN d >= 0.015 THEN -540.541 * d + 8.1081 ELSE idle END AS disp_drh_percent,
    CASE WHEN d <= -0.5 THEN 100 WHEN d <= -0.015 THEN -206.19 * d - 3.0928 WHEN d >= 0.5 THEN -100
         WHEN d > 0.015 THEN -206.19 * d + 3.0928 ELSE idle END AS disp_ffr_percent
FROM (
    SELECT *, f - 50 AS d, CASE WHEN f IS NOT NULL THEN 0 END AS idle
    FROM (SELECT area_id, dtm, CASE WHEN isfinite(f) THEN f END AS f FROM freq_samples)
)
