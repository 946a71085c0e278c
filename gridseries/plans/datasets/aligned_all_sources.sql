-- Readings with the headline columns of all four side feeds.
WITH generation AS (
    SELECT area_id, ts, count(*) AS generation_units, count(*) FILTER (quantity <> 0) AS running_units,
        sum(quantity) AS generation_total
    FROM $prepare_generation
    GROUP BY area_id, ts
)
SELECT site_id, b.dataset, ts, area_id, battery_output, disp_ffr_mw, disp_dcl_mw, disp_dch_mw,
    cleared_volume_dcl, clearing_price_dcl, cleared_volume_dch, clearing_price_dch,
    price AS day_ahead_price, generation_units, running_units, generation_total
FROM $aligned_model_inputs AS b
LEFT JOIN $prepare_day_ahead AS p USING (area_id, ts)
LEFT JOIN generation USING (area_id, ts)
