-- The last reading of each half-hour with its measures filled down.
WITH latest AS (
    SELECT site_id, dataset, ts, area_id, unit_name,
        temperature_2m_torhaven_weather, dewpoint_2m_torhaven_weather, apparent_temperature_torhaven_weather,
        precipitation_torhaven_weather, rain_torhaven_weather, snowfall_torhaven_weather,
        weathercode_torhaven_weather, surface_pressure_torhaven_weather, cloudcover_torhaven_weather,
        cloudcover_low_torhaven_weather, cloudcover_high_torhaven_weather, windspeed_10m_torhaven_weather,
        windspeed_100m_torhaven_weather, winddirection_10m_torhaven_weather,
        winddirection_100m_torhaven_weather, windgusts_10m_torhaven_weather, is_day_torhaven_weather,
        CASE WHEN dataset = 'train' THEN battery_output END AS battery_output
    FROM $timed_readings
    WHERE ts IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY site_id, dataset, ts)
)
SELECT site_id, dataset, ts, area_id, unit_name,
    last_value(CASE WHEN isfinite(COLUMNS('_weather|_output')) THEN COLUMNS('_weather|_output') END IGNORE NULLS)
        OVER (PARTITION BY site_id, dataset ORDER BY ts)
FROM latest
