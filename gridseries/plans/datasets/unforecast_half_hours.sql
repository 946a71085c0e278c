-- The test half-hours that are not in the scoring table, with the first reason that applies.
WITH weathered AS (
    SELECT site_id, dataset, ts, true AS has_weather FROM $prepare_base WHERE COLUMNS('_weather') IS NOT NULL
)
SELECT site_id, ts, CASE
    WHEN has_weather IS NULL THEN 'no weather yet'
    WHEN disp_ffr_mw IS NULL THEN 'no frequency features'
    ELSE 'history too short' END AS reason
FROM $aligned_model_inputs AS a
LEFT JOIN weathered USING (site_id, dataset, ts)
ANTI JOIN (SELECT site_id, ts FROM $scoring_table) AS s USING (site_id, ts)
WHERE dataset = 'test'
