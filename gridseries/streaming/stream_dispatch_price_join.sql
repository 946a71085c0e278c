-- Half-hourly response per service, with the auction block in force.
WITH demanded AS (
    UNPIVOT (
        SELECT area_id, ts, count(*) AS samples, avg(disp_dcl_percent) AS "DCL", avg(disp_dch_percent) AS "DCH",
            avg(disp_dml_percent) AS "DML", avg(disp_dmh_percent) AS "DMH",
            avg(disp_drl_percent) AS "DRL", avg(disp_drh_percent) AS "DRH"
        FROM $sample_responses
        GROUP BY area_id, ts
    ) ON COLUMNS(* EXCLUDE (area_id, ts, samples)) INTO NAME service VALUE percent_mean
)
SELECT d.area_id, d.service, ts, samples, percent_mean, cleared_volume, clearing_price,
    cleared_volume * percent_mean / 100 AS dispatched_mw
FROM demanded AS d
ASOF JOIN $auction_blocks AS b ON d.area_id = b.area_id AND d.service = b.service AND ts >= block_start
WHERE ts < block_start + INTERVAL 4 HOUR
