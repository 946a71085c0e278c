-- The features computed afresh over the backfilled series.
WITH store AS MATERIALIZED $frequency_backfill_merge
SELECT * FROM (WITH freq_samples AS (SELECT area_id, dtm, f FROM store) SELECT * FROM $frequency_features)
