-- The correlation of each site's output with each generating unit of its area.
SELECT site_id, g.unit_name, count(*) AS pairs,
    CASE WHEN pairs >= 3 AND min(battery_output) < max(battery_output) AND min(quantity) < max(quantity)
         THEN corr(battery_output, quantity) END AS correlation
FROM $prepare_base AS b JOIN $prepare_generation AS g USING (area_id, ts)
WHERE battery_output IS NOT NULL
GROUP BY site_id, g.unit_name
