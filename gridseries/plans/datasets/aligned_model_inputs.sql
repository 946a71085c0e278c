-- Readings with their area's frequency features and auction results.
WITH features AS $frequency_features, packed AS (
    SELECT area_id, ts, list(x ORDER BY statistic) AS frequency_stats,
        disp_ffr_mw, disp_dcl_mw, disp_dch_mw, efa_block_count, efa_hh_count
    FROM (UNPIVOT features ON COLUMNS('_(sum|mean|max|min|std|skew)$') INTO NAME statistic VALUE x)
    GROUP BY ALL
)
SELECT b.*,
    f.* EXCLUDE (area_id, ts) REPLACE (coalesce(frequency_stats, list_resize([]::DOUBLE[], 45)) AS frequency_stats),
    coalesce(cleared_volume_dcl, 0) AS cleared_volume_dcl, coalesce(clearing_price_dcl, 0) AS clearing_price_dcl,
    coalesce(cleared_volume_dch, 0) AS cleared_volume_dch, coalesce(clearing_price_dch, 0) AS clearing_price_dch
FROM $prepare_base AS b
LEFT JOIN packed AS f ON b.area_id = f.area_id AND b.ts = f.ts
LEFT JOIN $prepare_auctions AS a ON b.area_id = a.area_id AND b.ts = a.ts
