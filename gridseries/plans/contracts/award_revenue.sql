-- Energy and revenue of the distinct awards per unit, service and month.
WITH awards AS (
    SELECT DISTINCT * FROM dc_awards
    WHERE unit_name IS NOT NULL AND service IS NOT NULL AND isfinite(cleared_volume) AND delivery_start < delivery_end
), prices AS (
    SELECT area_id, service, block_start, block_start + INTERVAL 4 HOUR AS block_end, clearing_price
    FROM $auction_blocks
    WHERE clearing_price IS NOT NULL
), shared AS (
    SELECT a.*, clearing_price, CASE WHEN block_start IS NOT NULL
        THEN epoch(least(delivery_end, block_end) - greatest(delivery_start, block_start)) / 3600 END AS shared_hours
    FROM awards AS a LEFT JOIN prices AS p
        ON a.area_id = p.area_id AND a.service = p.service AND block_start < delivery_end AND delivery_start < block_end
), valued AS (
    SELECT * EXCLUDE (clearing_price, shared_hours),
        sum(shared_hours) AS priced_hours, sum(shared_hours * clearing_price) AS earned_per_mw
    FROM shared
    GROUP BY ALL
)
SELECT unit_name, service, date_trunc('month', delivery_start)::DATE AS month_start, count(*) AS awards,
    sum(cleared_volume * epoch(delivery_end - delivery_start) / 3600) AS awarded_mwh,
    coalesce(sum(cleared_volume * priced_hours), 0) AS priced_mwh,
    coalesce(sum(cleared_volume * earned_per_mw), 0) AS revenue
FROM valued
GROUP BY ALL
