-- The nine inputs of each area with their history.
WITH numbered AS (
    SELECT *, area_id AS series, row_number() OVER (PARTITION BY area_id ORDER BY ts) AS i FROM $history_inputs
)
SELECT * EXCLUDE (series, i) FROM numbered JOIN $row_history USING (series, i)
