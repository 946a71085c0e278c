-- What survives a round trip through CSV: everything but fractions of a second.
SELECT area_id, date_trunc('second', dtm) AS dtm, CASE WHEN isfinite(f) THEN f END AS f
FROM freq_samples
