-- The test rows with their 200 features, after warming up on each site's last 47 train rows.
WITH wanted AS (
    SELECT site_id, dataset, ts
    FROM $prepare_base
    QUALIFY dataset = 'test' OR row_number() OVER (PARTITION BY site_id, dataset ORDER BY ts DESC) <= 47
), numbered AS MATERIALIZED (
    SELECT *, site_id AS series, row_number() OVER (PARTITION BY site_id ORDER BY dataset = 'test', ts) AS i
    FROM $complete_rows JOIN wanted USING (site_id, dataset, ts)
)
SELECT * EXCLUDE (battery_output, dataset, area_id, unit_name, series, i)
FROM numbered JOIN $row_history USING (series, i)
WHERE i > 47
