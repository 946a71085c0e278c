-- The last published result of every area, service and block.
SELECT area_id, service, block_start, result_id,
    CASE WHEN isfinite(cleared_volume) THEN cleared_volume END AS cleared_volume,
    CASE WHEN isfinite(clearing_price) THEN clearing_price END AS clearing_price
FROM $timed_results
WHERE block_start IS NOT NULL
QUALIFY result_id = max(result_id) OVER (PARTITION BY area_id, service, block_start)
