-- The train rows that pass every filter, with their 200 features.
WITH numbered AS MATERIALIZED $flagged_train_rows
SELECT site_id, ts, battery_output, * EXCLUDE (
    site_id, ts, battery_output, dataset, area_id, unit_name,
    series, i, center, spread, has_history, is_ordinary, is_active, is_final)
FROM numbered JOIN $row_history USING (series, i)
WHERE is_final
