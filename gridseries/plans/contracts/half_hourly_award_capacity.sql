-- Distinct awards, units and MW per area, service and half-hour.
SELECT area_id, service, ts, count(*) AS awards, count(DISTINCT unit_name) AS units,
    coalesce(sum(cleared_volume) FILTER (isfinite(cleared_volume)), 0) AS cleared_mw
FROM (
    SELECT *, unnest(range(time_bucket(INTERVAL 30 MINUTE, delivery_start), delivery_end, INTERVAL 30 MINUTE)) AS ts
    FROM (SELECT DISTINCT * FROM dc_awards WHERE service IS NOT NULL)
)
WHERE ts >= delivery_start
GROUP BY area_id, service, ts
