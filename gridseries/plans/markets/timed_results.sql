-- Auction results with the wall-clock time and offset of both bounds.
SELECT *,
    try_cast(regexp_extract(delivery_start, pattern, 1) AS TIMESTAMP) AS block_start,
    try_cast(regexp_extract(delivery_end, pattern, 1) AS TIMESTAMP) AS block_end,
    regexp_extract(delivery_start, pattern, 2) AS start_offset,
    regexp_extract(delivery_end, pattern, 2) AS end_offset
FROM (
    SELECT *, '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?$' AS pattern
    FROM auction_results
)
