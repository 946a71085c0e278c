-- Aligned readings with their calendar features, where no feature is null.
SELECT a.*, c.* EXCLUDE (site_id, dataset, ts), in_dx
FROM $aligned_model_inputs AS a
JOIN $calendar_features AS c USING (site_id, dataset, ts)
JOIN $service_period_flag AS p USING (site_id, dataset, ts)
WHERE list_count(frequency_stats) = 45 AND COLUMNS('_weather') IS NOT NULL
