-- Interpolated prices on half-hours, labelled train or test.
WITH latest AS (
    SELECT area_id, ts AS hour_ts, price
    FROM $typed_prices
    WHERE ts IS NOT NULL
    QUALIFY price_id = max(price_id) OVER (PARTITION BY area_id, ts)
), anchored AS (
    SELECT *,
        max(i) FILTER (price IS NOT NULL) OVER earlier AS i0, last_value(price IGNORE NULLS) OVER earlier AS p0,
        min(i) FILTER (price IS NOT NULL) OVER later AS i1, last_value(price IGNORE NULLS) OVER later AS p1
    FROM (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY hour_ts) AS i FROM latest)
    WINDOW earlier AS (PARTITION BY area_id ORDER BY i), later AS (PARTITION BY area_id ORDER BY i DESC)
), grid AS (
    SELECT area_id,
        unnest(generate_series(time_bucket(INTERVAL 30 MINUTE, min(hour_ts)), max(hour_ts), INTERVAL 30 MINUTE)) AS ts
    FROM latest
    GROUP BY area_id
)
SELECT g.area_id, ts, CASE WHEN ts <= '2022-11-10 23:30:00' THEN 'train' ELSE 'test' END AS dataset,
    coalesce(price, p0 + (p1 - p0) * (i - i0) / nullif(i1 - i0, 0), p0) AS price
FROM grid AS g ASOF LEFT JOIN anchored AS a ON g.area_id = a.area_id AND ts >= hour_ts
WHERE ts <= '2023-06-05 23:30:00'
