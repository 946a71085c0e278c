-- Each site's rows after every step towards the training table.
WITH received AS (
    SELECT site_id, count(*) AS raw_rows, count(DISTINCT ts) AS joined_rows
    FROM $timed_readings
    WHERE dataset = 'train'
    GROUP BY site_id
)
SELECT site_id, raw_rows, joined_rows, count(ts) AS complete_rows, count(*) FILTER (has_history) AS history_rows,
    count(*) FILTER (is_ordinary) AS sigma_rows, count(*) FILTER (is_active) AS band_rows,
    count(*) FILTER (is_final) AS final_rows
FROM received LEFT JOIN $flagged_train_rows USING (site_id)
GROUP BY site_id, raw_rows, joined_rows
