-- The usable samples with their responses and the start of their half-hour.
SELECT *, time_bucket(INTERVAL 30 MINUTE, dtm) AS ts
FROM $dispatch_curves
WHERE dtm IS NOT NULL AND f IS NOT NULL
