-- All six auctions on half-hours, each last block held for four hours.
WITH blocks AS $auction_blocks, grid AS (
    SELECT area_id, service, unnest(generate_series(
        time_bucket(INTERVAL 30 MINUTE, min(block_start)), max(block_start) + INTERVAL 4 HOUR - INTERVAL 1 MICROSECOND,
        INTERVAL 30 MINUTE)) AS ts
    FROM blocks
    GROUP BY area_id, service
)
SELECT g.area_id, ts,
    coalesce(max(cleared_volume) FILTER (g.service = 'DCL'), 0) AS cleared_volume_dcl,
    coalesce(max(clearing_price) FILTER (g.service = 'DCL'), 0) AS clearing_price_dcl,
    coalesce(max(cleared_volume) FILTER (g.service = 'DCH'), 0) AS cleared_volume_dch,
    coalesce(max(clearing_price) FILTER (g.service = 'DCH'), 0) AS clearing_price_dch,
    coalesce(max(cleared_volume) FILTER (g.service = 'DML'), 0) AS cleared_volume_dml,
    coalesce(max(clearing_price) FILTER (g.service = 'DML'), 0) AS clearing_price_dml,
    coalesce(max(cleared_volume) FILTER (g.service = 'DMH'), 0) AS cleared_volume_dmh,
    coalesce(max(clearing_price) FILTER (g.service = 'DMH'), 0) AS clearing_price_dmh,
    coalesce(max(cleared_volume) FILTER (g.service = 'DRL'), 0) AS cleared_volume_drl,
    coalesce(max(clearing_price) FILTER (g.service = 'DRL'), 0) AS clearing_price_drl,
    coalesce(max(cleared_volume) FILTER (g.service = 'DRH'), 0) AS cleared_volume_drh,
    coalesce(max(clearing_price) FILTER (g.service = 'DRH'), 0) AS clearing_price_drh
FROM grid AS g ASOF LEFT JOIN blocks AS b ON g.area_id = b.area_id AND g.service = b.service AND ts >= block_start
GROUP BY g.area_id, ts
HAVING bool_or(g.service = 'DCL')
