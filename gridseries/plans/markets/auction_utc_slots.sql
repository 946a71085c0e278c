-- The newest result covering each UTC half-hour. British summer time runs from 01:00 UTC on the
-- last Sunday of March to the same time in October, which is 02:00 on the summer clock.
WITH bounds AS (
    SELECT result_id, unnest([true, false]) AS is_start, unnest([block_start, block_end]) AS wall,
        unnest([start_offset, end_offset]) AS suffix
    FROM $timed_results
), shifted AS (
    SELECT *, make_date(year(wall), 3, 31) AS march, make_date(year(wall), 10, 31) AS october,
        wall - to_minutes(CASE
            WHEN suffix = 'Z' THEN 0
            WHEN suffix <> '' THEN (suffix[1] || '1')::INT * (suffix[2:3]::INT * 60 + suffix[5:6]::INT)
            WHEN wall >= march - dayofweek(march)::INT + INTERVAL 2 HOUR
                AND wall < october - dayofweek(october)::INT + INTERVAL 2 HOUR THEN 60
            ELSE 0 END) AS utc
    FROM bounds
), slots AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 30 MINUTE, opens), closes, INTERVAL 30 MINUTE)) AS utc_ts
    FROM (SELECT result_id, max(utc) FILTER (is_start) AS opens, max(utc) FILTER (NOT is_start) AS closes
          FROM shifted GROUP BY result_id)
)
SELECT area_id, service, utc_ts, result_id,
    CASE WHEN isfinite(cleared_volume) THEN cleared_volume END AS cleared_volume,
    CASE WHEN isfinite(clearing_price) THEN clearing_price END AS clearing_price
FROM slots JOIN auction_results USING (result_id)
WHERE utc_ts >= opens AND service IN ('DCL', 'DCH', 'DML', 'DMH', 'DRL', 'DRH')
QUALIFY result_id = max(result_id) OVER (PARTITION BY area_id, service, utc_ts)
