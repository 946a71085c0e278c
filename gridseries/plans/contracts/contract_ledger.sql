-- Tenders and awards as one table of intervals.
SELECT tender_ref, status, company_name, unit_name, start_ts, end_ts, file_name, 'FFR' AS service,
    CASE WHEN isfinite(primary_02_mw) THEN primary_02_mw END AS primary_02_mw,
    CASE WHEN isfinite(primary_05_mw) THEN primary_05_mw END AS primary_05_mw,
    CASE WHEN isfinite(primary_08_mw) THEN primary_08_mw END AS primary_08_mw,
    CASE WHEN isfinite(secondary_02_mw) THEN secondary_02_mw END AS secondary_02_mw,
    CASE WHEN isfinite(secondary_05_mw) THEN secondary_05_mw END AS secondary_05_mw,
    CASE WHEN isfinite(high_02_mw) THEN high_02_mw END AS high_02_mw,
    CASE WHEN isfinite(high_05_mw) THEN high_05_mw END AS high_05_mw
FROM $dated_tenders
UNION ALL BY NAME
SELECT 'Accepted' AS status, company AS company_name, unit_name, delivery_start AS start_ts,
    delivery_end AS end_ts, service, CASE WHEN isfinite(cleared_volume) THEN cleared_volume END AS dc_volume
FROM dc_awards
