-- Steps between sample times that exceed their area's most common step.
WITH steps AS (
    SELECT area_id, lag(t) OVER (PARTITION BY area_id ORDER BY t) AS last_before, t AS first_after,
        date_diff('second', last_before, t) AS gap_seconds
    FROM (SELECT DISTINCT area_id, date_trunc('second', dtm) AS t FROM $sample_responses)
), cadences AS (
    SELECT area_id, gap_seconds AS cadence_seconds
    FROM steps
    WHERE gap_seconds IS NOT NULL
    GROUP BY area_id, gap_seconds
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY count(*) DESC, gap_seconds) = 1
)
SELECT area_id, last_before, first_after, cadence_seconds, gap_seconds,
    ceil(gap_seconds / cadence_seconds)::BIGINT - 1 AS missing_samples
FROM steps JOIN cadences USING (area_id)
WHERE gap_seconds > cadence_seconds
