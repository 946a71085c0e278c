-- The complete train rows, numbered per site, with the filters that each has passed so far.
SELECT *, i > 47 AS has_history,
    has_history AND (abs(battery_output - center) <= 4 * spread OR spread = 0) AS is_ordinary,
    is_ordinary AND battery_output NOT BETWEEN 0.022 AND 0.03 AS is_active,
    is_active AND ts NOT BETWEEN '2022-04-30' AND '2022-06-01' AS is_final
FROM (
    SELECT *, avg(battery_output) FILTER (i > 47) OVER (PARTITION BY site_id) AS center,
        stddev_samp(battery_output) FILTER (i > 47) OVER (PARTITION BY site_id) AS spread
    FROM (
        SELECT *, site_id AS series, row_number() OVER (PARTITION BY site_id ORDER BY ts) AS i
        FROM $complete_rows
        WHERE battery_output IS NOT NULL
    )
)
