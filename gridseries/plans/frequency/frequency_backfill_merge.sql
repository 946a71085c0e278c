-- The stored series after the latest download of each time has been applied.
WITH initial AS (
    SELECT area_id, dtm, max(f) AS old_f FROM $sample_responses GROUP BY area_id, dtm
), downloads AS (
    SELECT area_id, dtm, f AS new_f
    FROM $frequency_feed_ingest JOIN freq_responses USING (response_id, area_id)
    WHERE f IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY area_id, dtm ORDER BY fetched_at DESC, response_id DESC, record_index DESC) = 1
)
SELECT area_id, dtm, coalesce(new_f, old_f) AS f,
    CASE WHEN old_f IS NULL THEN 'inserted' WHEN new_f <> old_f THEN 'updated' ELSE 'kept' END AS outcome
FROM initial FULL JOIN downloads USING (area_id, dtm)
