-- The encoding of every level of the fifteen categorical features.
WITH levels AS (
    SELECT feature, "level", count(*) AS level_rows, avg(battery_output) AS mean_output,
        count(*) OVER (PARTITION BY feature) <= 25 AS is_few
    FROM (
        UNPIVOT $training_table
        ON "year", season, is_winter, "month", week_of_year, "day", "dayofweek", "hour", "minute",
            is_wknd, is_working_hr, is_lunch_hr, efa_block_count, efa_hh_count, in_dx
        INTO NAME feature VALUE "level"
    )
    GROUP BY feature, "level"
)
SELECT feature, "level", CASE WHEN is_few THEN 'one_hot' ELSE 'target' END AS "method", level_rows,
    CASE WHEN is_few THEN row_number() OVER (PARTITION BY feature ORDER BY "level") - 1 END::INT AS one_hot_index,
    CASE WHEN NOT is_few THEN mean_output END AS target_mean
FROM levels
