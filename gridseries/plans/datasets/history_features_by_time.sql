-- Lags and rolling figures of dispatch by the clock.
WITH framed AS (
    SELECT area_id, ts, input_name, x, (count(*) OVER whole)::INT AS slots_24h,
        max(x) OVER (w RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE PRECEDING) AS back1,
        max(x) OVER (w RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 60 MINUTE PRECEDING) AS back2,
        CASE WHEN count(*) OVER whole = 48 THEN list(x) OVER whole END AS last48,
        CASE WHEN count(*) OVER half = 24 THEN list(x) OVER half END AS last24,
        CASE WHEN count(*) OVER sixth = 8 THEN list(x) OVER sixth END AS last8
    FROM (UNPIVOT $dispatch_mw ON disp_ffr_mw, disp_dcl_mw, disp_dch_mw INTO NAME input_name VALUE x)
    WINDOW w AS (PARTITION BY area_id, input_name ORDER BY ts),
        whole AS (PARTITION BY area_id, input_name ORDER BY ts RANGE INTERVAL 1410 MINUTE PRECEDING),
        half AS (PARTITION BY area_id, input_name ORDER BY ts RANGE INTERVAL 690 MINUTE PRECEDING),
        sixth AS (PARTITION BY area_id, input_name ORDER BY ts RANGE INTERVAL 210 MINUTE PRECEDING)
)
PIVOT framed ON input_name IN ('disp_ffr_mw', 'disp_dcl_mw', 'disp_dch_mw')
USING max(back1) AS lag_30m, max(back2) AS lag_1h, max(list_avg(last48)) AS avg_24h, max(list_max(last48)) AS max_24h,
    max(list_min(last48)) AS min_24h, max(list_sum(last48)) AS sum_24h, max(list_avg(last24)) AS avg_12h,
    max(list_sum(last24)) AS sum_12h, max(list_avg(last8)) AS avg_4h, max(list_sum(last8)) AS sum_4h,
    max(x - back1) AS diff1, max(x - back2) AS diff2
GROUP BY area_id, ts, slots_24h
