-- The distinct downloaded samples.
SELECT DISTINCT area_id, dtm, f FROM $frequency_feed_ingest WHERE f IS NOT NULL
