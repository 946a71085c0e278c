-- Train outputs within two deviations of their site's mean, and all test rows.
SELECT reading_id, site_id, dataset, battery_output,
    avg(battery_output) OVER site AS output_mean, stddev_samp(battery_output) OVER site AS output_std
FROM site_readings
WHERE dataset = 'train' AND isfinite(battery_output)
WINDOW site AS (PARTITION BY site_id)
QUALIFY abs(battery_output - output_mean) <= 2 * output_std OR output_std = 0
UNION ALL BY NAME
SELECT reading_id, site_id, dataset FROM site_readings WHERE dataset = 'test'
