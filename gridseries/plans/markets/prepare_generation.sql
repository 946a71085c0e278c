-- Every cell of each area's time-by-unit matrix.
WITH cells AS (
    SELECT area_id, ts, unit_name, sum(mw) AS mw
    FROM $typed_generation
    WHERE ts IS NOT NULL AND unit_name IS NOT NULL
    GROUP BY ALL
), units AS (
    SELECT *, column_name = '' OR count(*) OVER (PARTITION BY area_id, column_name) > 1 AS name_clash
    FROM (SELECT DISTINCT area_id, unit_name, regexp_replace(unit_name, '\W', '', 'g') AS column_name FROM cells)
)
SELECT area_id, ts, unit_name, column_name, name_clash, coalesce(mw, 0) AS quantity
FROM (SELECT DISTINCT area_id, ts FROM cells)
JOIN units USING (area_id)
LEFT JOIN cells USING (area_id, ts, unit_name)
