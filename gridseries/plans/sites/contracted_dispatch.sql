-- Output beside the MW that awards and frequency demanded over the half-hour before.
WITH readings AS (
    SELECT *, ts - INTERVAL 30 MINUTE AS since FROM $prepare_base WHERE dataset = 'train'
), demanded AS (
    UNPIVOT (
        SELECT r.area_id, since, avg(disp_dcl_percent) AS "DCL", avg(disp_dch_percent) AS "DCH",
            avg(disp_dml_percent) AS "DML", avg(disp_dmh_percent) AS "DMH",
            avg(disp_drl_percent) AS "DRL", avg(disp_drh_percent) AS "DRH"
        FROM (SELECT DISTINCT area_id, since, ts FROM readings) AS r
        JOIN $sample_responses AS s ON r.area_id = s.area_id AND dtm >= since AND dtm < r.ts
        GROUP BY r.area_id, since
    ) ON COLUMNS(* EXCLUDE (area_id, since)) INTO NAME service VALUE response
), awarded AS (
    SELECT r.*, service, cleared_volume
    FROM readings AS r JOIN dc_awards AS a ON r.unit_name = a.unit_name AND delivery_start <= since AND since < delivery_end
    WHERE service IN ('DCL', 'DCH', 'DML', 'DMH', 'DRL', 'DRH') AND isfinite(cleared_volume)
)
SELECT site_id, ts, count(*) AS awards, sum(cleared_volume) AS contracted_mw,
    sum(cleared_volume * response / 100) AS expected_mw, battery_output, battery_output - expected_mw AS excess_mw
FROM awarded LEFT JOIN demanded USING (area_id, since, service)
GROUP BY site_id, ts, battery_output
