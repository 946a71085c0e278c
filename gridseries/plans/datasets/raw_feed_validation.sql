-- Bad times, missing values and repeated keys per feed and area.
WITH checked(feed, area_id, ts, is_missing, site_id, label) AS (
    SELECT 'freq_samples', area_id, dtm, isfinite(f) IS NOT TRUE, NULL::BIGINT, NULL::VARCHAR FROM freq_samples
    UNION ALL
    SELECT 'site_readings', area_id, ts, dataset = 'train' AND isfinite(battery_output) IS NOT TRUE, site_id, dataset
    FROM $timed_readings
    UNION ALL
    SELECT 'auction_results', area_id, block_start, isfinite(clearing_price) IS NOT TRUE, NULL, service
    FROM $timed_results
    UNION ALL
    SELECT 'day_ahead_prices', area_id, ts, price IS NULL, NULL, NULL FROM $typed_prices
    UNION ALL
    SELECT 'unit_generation', area_id, ts, mw IS NULL, NULL, unit_name FROM $typed_generation
)
SELECT feed, area_id, count(*) AS total_rows, count(*) - count(ts) AS bad_time_rows,
    count(*) FILTER (is_missing) AS missing_value_rows,
    count(ts) - count(DISTINCT (ts, site_id, label)) FILTER (ts IS NOT NULL) AS repeated_rows,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM checked
GROUP BY feed, area_id
