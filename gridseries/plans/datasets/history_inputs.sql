-- The nine series whose past the forecast sees.
SELECT area_id, ts, disp_ffr_percent_sum, disp_dcl_percent_sum, disp_dch_percent_sum, delta_freq_sum,
    disp_ffr_percent_mean, disp_ffr_percent_max, disp_ffr_percent_min,
    coalesce(cleared_volume_dcl, 0) AS cleared_volume_dcl, coalesce(cleared_volume_dch, 0) AS cleared_volume_dch
FROM $frequency_features LEFT JOIN $prepare_auctions USING (area_id, ts)
