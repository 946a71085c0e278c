-- The reading from the latest batch for every unit and time.
SELECT area_id, unit_name, ts, mw AS quantity, batch_date
FROM $typed_generation
WHERE ts IS NOT NULL AND unit_name IS NOT NULL AND mw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_id, unit_name, ts ORDER BY batch_date DESC, mw DESC) = 1
