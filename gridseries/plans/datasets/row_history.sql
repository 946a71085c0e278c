-- The 108 history features of the rows numbered(series, i, area_id, ts), which the caller defines.
WITH derived AS (
    SELECT series, i, input_name, [
        CASE WHEN i >= 24 THEN avg(x) OVER half END, CASE WHEN i >= 48 THEN avg(x) OVER whole END,
        CASE WHEN i >= 8 THEN avg(x) OVER sixth END, x - lag(x, 1) OVER w, x - lag(x, 2) OVER w,
        lag(x, 2) OVER w, lag(x, 1) OVER w,
        CASE WHEN i >= 48 THEN max(x) OVER whole END, CASE WHEN i >= 48 THEN min(x) OVER whole END,
        CASE WHEN i >= 24 THEN sum(x) OVER half END, CASE WHEN i >= 48 THEN sum(x) OVER whole END,
        CASE WHEN i >= 8 THEN sum(x) OVER sixth END
    ] AS features
    FROM (
        UNPIVOT (SELECT series, i, h.* FROM numbered JOIN $history_inputs AS h USING (area_id, ts))
        ON COLUMNS(* EXCLUDE (series, i, area_id, ts)) INTO NAME input_name VALUE x
    )
    WINDOW w AS (PARTITION BY series, input_name ORDER BY i),
        whole AS (PARTITION BY series, input_name ORDER BY i ROWS 47 PRECEDING),
        half AS (PARTITION BY series, input_name ORDER BY i ROWS 23 PRECEDING),
        sixth AS (PARTITION BY series, input_name ORDER BY i ROWS 7 PRECEDING)
)
SELECT series, i, flatten(list(features ORDER BY input_name)) AS history
FROM derived
GROUP BY series, i
