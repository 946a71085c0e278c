-- The fifty features of each finished half-hour with at least three samples, labelled by its end.
WITH measures AS (
    UNPIVOT (
        SELECT area_id, ts + INTERVAL 30 MINUTE AS ts, f, delta_freq,
            disp_dcl_percent, disp_dch_percent, disp_ffr_percent,
            disp_dcl_percent / 1800 AS disp_dcl_percent_kwh_per_kw,
            disp_dch_percent / 1800 AS disp_dch_percent_kwh_per_kw,
            disp_ffr_percent / 1800 AS disp_ffr_percent_kwh_per_kw
        FROM $sample_responses AS s
        QUALIFY s.ts < max(s.ts) OVER (PARTITION BY area_id) AND count(*) OVER (PARTITION BY area_id, s.ts) >= 3
    ) ON COLUMNS(* EXCLUDE (area_id, ts)) INTO NAME measure VALUE x
), described AS (
    SELECT area_id, ts, measure, sum(x) AS total, avg(x) AS mean, max(x) AS highest, min(x) AS lowest,
        stddev_samp(x) AS std,
        CASE WHEN min(x) = max(x) THEN 0
             ELSE count(*) / (count(*) - 1) / (count(*) - 2) * sum(pow(x - center, 3)) / pow(stddev_samp(x), 3)
        END AS skew
    FROM (SELECT *, avg(x) OVER (PARTITION BY area_id, ts, measure) AS center FROM measures)
    GROUP BY area_id, ts, measure
), wide AS (
    PIVOT described ON measure IN (
        'f', 'delta_freq', 'disp_dcl_percent', 'disp_dch_percent', 'disp_ffr_percent',
        'disp_dcl_percent_kwh_per_kw', 'disp_dch_percent_kwh_per_kw', 'disp_ffr_percent_kwh_per_kw'
    )
    USING max(total) AS "sum", max(mean) AS "mean", max(highest) AS "max", max(lowest) AS "min",
        max(std) AS "std", max(skew) AS "skew"
    GROUP BY area_id, ts
)
SELECT * EXCLUDE (disp_dcl_percent_skew, disp_dch_percent_skew, disp_ffr_percent_skew),
    disp_ffr_percent_kwh_per_kw_sum / 100 * 32 AS disp_ffr_mw,
    disp_dcl_percent_kwh_per_kw_sum / 100 * 32 AS disp_dcl_mw,
    disp_dch_percent_kwh_per_kw_sum / 100 * 32 AS disp_dch_mw,
    ((hour(ts) + 1) % 24 // 4)::INT AS efa_block_count,
    ((hour(ts) + 1) % 4 * 2 + minute(ts) // 30)::INT AS efa_hh_count
FROM wide
