-- The twenty calendar features of every battery half-hour.
SELECT site_id, dataset, ts, year(ts)::INT AS "year", (month(ts) % 12 // 3 + 1)::INT AS season,
    (month(ts) IN (12, 1, 2))::INT AS is_winter, month(ts)::INT AS "month", week(ts)::INT AS week_of_year,
    day(ts)::INT AS "day", (isodow(ts) - 1)::INT AS "dayofweek", hour(ts)::INT AS "hour", minute(ts)::INT AS "minute",
    (isodow(ts) >= 6)::INT AS is_wknd, (hour(ts) BETWEEN 8 AND 19)::INT AS is_working_hr,
    (hour(ts) = 13)::INT AS is_lunch_hr, (ts::DATE IN (SELECT holiday_date FROM public_holidays))::INT AS holiday,
    hour(ts) + minute(ts) / 60 AS hourmin,
    sin(2 * pi() * hourmin / 24) AS hour_x, cos(2 * pi() * hourmin / 24) AS hour_y,
    sin(2 * pi() * day(ts) / day(last_day(ts))) AS day_x, cos(2 * pi() * day(ts) / day(last_day(ts))) AS day_y,
    sin(2 * pi() * month(ts) / 12) AS month_x, cos(2 * pi() * month(ts) / 12) AS month_y
FROM $prepare_base
