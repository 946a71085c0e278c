-- Accepted tenders and MW per half-hour, within their daily frames.
WITH tenders AS MATERIALIZED (
    SELECT *, row_number() OVER () AS tender FROM $dated_tenders WHERE status = 'Accepted'
), frames AS (
    SELECT tender, midnight, CASE
        WHEN isodow(midnight) = 7 OR midnight::DATE IN (SELECT holiday_date FROM public_holidays)
            THEN [sunday_from, sunday_to]
        WHEN isodow(midnight) = 6 THEN [saturday_from, saturday_to]
        ELSE [weekday_from, weekday_to] END AS frame
    FROM (SELECT *, unnest(generate_series(start_ts, end_ts, INTERVAL 1 DAY)) AS midnight FROM tenders)
), windows AS (
    SELECT tender, midnight + to_minutes(a // 100 * 60 + a % 100) AS opens,
        midnight + to_minutes(b // 100 * 60 + b % 100) + to_days((b <= a)::INT) AS closes
    FROM (SELECT *, frame[1] AS a, frame[2] AS b FROM frames)
    WHERE a BETWEEN 0 AND 2359 AND b BETWEEN 0 AND 2359 AND a % 100 < 60 AND b % 100 < 60
), covered AS (
    SELECT DISTINCT tender, ts
    FROM (SELECT *, unnest(range(time_bucket(INTERVAL 30 MINUTE, opens), closes, INTERVAL 30 MINUTE)) AS ts FROM windows)
    WHERE ts >= opens
)
SELECT ts, count(tender) AS tenders,
    coalesce(sum(primary_05_mw) FILTER (isfinite(primary_05_mw)), 0) AS primary_05_mw,
    coalesce(sum(secondary_05_mw) FILTER (isfinite(secondary_05_mw)), 0) AS secondary_05_mw,
    coalesce(sum(high_05_mw) FILTER (isfinite(high_05_mw)), 0) AS high_05_mw
FROM range(TIMESTAMP '2021-07-01', TIMESTAMP '2024-01-01', INTERVAL 30 MINUTE) AS calendar(ts)
LEFT JOIN covered USING (ts)
LEFT JOIN tenders USING (tender)
GROUP BY ts
