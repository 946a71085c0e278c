-- The records of the saved frequency responses that have a real time.
WITH lists AS (
    SELECT response_id, area_id,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.result.records[*]') AS records
    FROM freq_responses
), fields AS (
    SELECT response_id, record_index, area_id, record ->> 'dtm' AS dtm, trim(record ->> 'f') AS f
    FROM (SELECT response_id, area_id, generate_subscripts(records, 1) - 1 AS record_index, unnest(records) AS record
          FROM lists)
)
SELECT response_id, record_index::INT AS record_index, area_id, try_cast(dtm AS TIMESTAMP) AS dtm,
    CASE WHEN f SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?' AND isfinite(try_cast(f AS DOUBLE))
         THEN try_cast(f AS DOUBLE) END AS f
FROM fields
WHERE strftime(try_cast(dtm AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = dtm
