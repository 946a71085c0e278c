-- Each unit's awards merged where they overlap or touch.
WITH reached AS (
    SELECT *, max(delivery_end) OVER (
        PARTITION BY unit_name ORDER BY delivery_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM dc_awards
    WHERE unit_name IS NOT NULL AND delivery_start <= delivery_end
), numbered AS (
    SELECT *, count(*) FILTER (delivery_start > reach) OVER (PARTITION BY unit_name ORDER BY delivery_start) AS stretch
    FROM reached
)
SELECT unit_name, min(delivery_start) AS period_start, max(delivery_end) AS period_end,
    count(*) AS awards, count(DISTINCT service) AS services
FROM numbered
GROUP BY unit_name, stretch
