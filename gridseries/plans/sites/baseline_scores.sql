-- The errors of a 32 MW battery that follows the firm-response curve exactly.
WITH paired AS (
    SELECT site_id, battery_output AS y, disp_ffr_percent_mean / 100 * 32 AS p
    FROM $prepare_base JOIN $frequency_features USING (area_id, ts)
    WHERE battery_output IS NOT NULL
)
SELECT site_id, count(*) AS pairs, avg(abs(p - y)) AS mae, avg(pow(p - y, 2)) AS mse, sqrt(mse) AS rmse,
    CASE WHEN min(y) < max(y) THEN 1 - mse / var_pop(y) END AS r2,
    sqrt(avg(pow(ln(1 + abs(p)) - ln(1 + abs(y)), 2))) AS rmsle, avg(abs(p - y) / nullif(abs(y), 0)) AS mape,
    sum(sum(abs(p - y))) OVER () / sum(count(*)) OVER () AS overall_mae
FROM paired
GROUP BY site_id
