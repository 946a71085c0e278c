-- How many of each month's half-hours hold enough samples to have features.
SELECT area_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS half_hours,
    count(*) FILTER (samples = 0) AS empty_half_hours,
    count(*) FILTER (samples BETWEEN 1 AND 2) AS thin_half_hours,
    avg((samples >= 3)::INT) AS usable_share
FROM $frequency_bucket_stats
GROUP BY ALL
