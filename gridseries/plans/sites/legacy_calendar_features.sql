-- The calendar features with winter in autumn, angles in degrees and 31-day months.
SELECT * REPLACE (
    (season = 4)::INT AS is_winter,
    sin(15 * hourmin) AS hour_x, cos(15 * hourmin) AS hour_y,
    sin(360 / 31 * "day") AS day_x, cos(360 / 31 * "day") AS day_y,
    sin(30 * "month") AS month_x, cos(30 * "month") AS month_y
)
FROM $calendar_features
