-- The typed and numbered auction records of the 2022 trading year.
WITH lists AS (
    SELECT response_id, area_id,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.result.records[*]') AS records
    FROM auction_responses
), fields AS (
    SELECT *, record ->> 'Cleared Volume' AS volume, record ->> 'Clearing Price' AS price
    FROM (SELECT response_id, area_id, generate_subscripts(records, 1) - 1 AS place, unnest(records) AS record FROM lists)
), typed AS (
    SELECT response_id, place::INT AS record_index, area_id, record ->> 'Service' AS service,
        try_strptime(record ->> 'EFA Date', '%Y-%m-%d')::DATE AS efa_date,
        try_strptime(record ->> 'Delivery Start', '%Y-%m-%dT%H:%M:%S') AS delivery_start,
        try_strptime(record ->> 'Delivery End', '%Y-%m-%dT%H:%M:%S') AS delivery_end,
        CASE WHEN trim(volume) SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?' AND isfinite(try_cast(volume AS DOUBLE))
             THEN try_cast(volume AS DOUBLE) END AS cleared_volume,
        CASE WHEN trim(price) SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?' AND isfinite(try_cast(price AS DOUBLE))
             THEN try_cast(price AS DOUBLE) END AS clearing_price
    FROM fields
)
SELECT *, CASE WHEN efa_date IS NOT NULL
    THEN dense_rank() OVER (PARTITION BY area_id ORDER BY efa_date NULLS LAST) - 1 END::INT AS date_number
FROM typed
WHERE delivery_start BETWEEN '2021-12-31 23:00:00' AND '2022-12-31 19:00:00'
QUALIFY service IN ('DCL', 'DCH', 'DML', 'DMH', 'DRL', 'DRH')
