-- Generation rows with their parsed time and quantity.
SELECT *, CASE WHEN local_datetime SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?'
               THEN try_cast(local_datetime AS TIMESTAMP) END AS ts,
    CASE WHEN trim(quantity) SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?' AND isfinite(try_cast(quantity AS DOUBLE))
         THEN try_cast(quantity AS DOUBLE) END AS mw
FROM unit_generation
