-- Mean frequency and response per four-hour block of the trading day.
SELECT area_id, block_start, (block_start + INTERVAL 4 HOUR)::DATE AS efa_date,
    ((hour(block_start) + 1) % 24 // 4 + 1)::INT AS efa_block, count(*) AS samples, avg(f) AS f_mean,
    avg(disp_dcl_percent) AS disp_dcl_percent_mean,
    avg(disp_dch_percent) AS disp_dch_percent_mean,
    avg(disp_dml_percent) AS disp_dml_percent_mean,
    avg(disp_dmh_percent) AS disp_dmh_percent_mean,
    avg(disp_drl_percent) AS disp_drl_percent_mean,
    avg(disp_drh_percent) AS disp_drh_percent_mean
FROM (SELECT *, time_bucket(INTERVAL 4 HOUR, dtm, TIMESTAMP '2000-01-01 23:00:00') AS block_start FROM $sample_responses)
GROUP BY area_id, block_start
