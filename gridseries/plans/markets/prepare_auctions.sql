-- The containment auctions on half-hours.
WITH blocks AS $auction_blocks, grid AS (
    SELECT area_id, service, unnest(generate_series(
        time_bucket(INTERVAL 30 MINUTE, min(block_start)), max(block_start),
        INTERVAL 30 MINUTE)) AS ts
    FROM blocks
    GROUP BY area_id, service
)
SELECT g.area_id, ts,
    coalesce(max(cleared_volume) FILTER (g.service = 'DCL'), 0) AS cleared_volume_dcl,
    coalesce(max(clearing_price) FILTER (g.service = 'DCL'), 0) AS clearing_price_dcl,
    coalesce(max(cleared_volume) FILTER (g.service = 'DCH'), 0) AS cleared_volume_dch,
    coalesce(max(clearing_price) FILTER (g.service = 'DCH'), 0) AS clearing_price_dch
FROM grid AS g ASOF LEFT JOIN blocks AS b ON g.area_id = b.area_id AND g.service = b.service AND ts >= block_start
GROUP BY g.area_id, ts
HAVING bool_or(g.service = 'DCL')
