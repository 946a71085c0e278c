-- Half-hourly dispatch of a 32 MW battery.
SELECT area_id, ts, count(*) AS samples,
    sum(disp_dcl_percent) / 1800 / 100 * 32 AS disp_dcl_mw,
    sum(disp_dch_percent) / 1800 / 100 * 32 AS disp_dch_mw,
    sum(disp_dml_percent) / 1800 / 100 * 32 AS disp_dml_mw,
    sum(disp_dmh_percent) / 1800 / 100 * 32 AS disp_dmh_mw,
    sum(disp_drl_percent) / 1800 / 100 * 32 AS disp_drl_mw,
    sum(disp_drh_percent) / 1800 / 100 * 32 AS disp_drh_mw,
    sum(disp_ffr_percent) / 1800 / 100 * 32 AS disp_ffr_mw
FROM $sample_responses
GROUP BY area_id, ts
