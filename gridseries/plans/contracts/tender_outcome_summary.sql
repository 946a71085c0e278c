-- Each company's distinct bids per monthly tender.
WITH bids AS (
    SELECT split_part(tender_ref, '.', 1) AS tender_round, trim(company_name, ' ') AS company,
        lower(trim(status, ' ')) AS outcome, CASE WHEN isfinite(primary_05_mw) THEN primary_05_mw END AS mw,
        CASE WHEN trim(asked) SIMILAR TO '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?' AND isfinite(try_cast(asked AS DOUBLE))
             THEN try_cast(asked AS DOUBLE) END AS fee
    FROM (SELECT DISTINCT * EXCLUDE (file_name), availability_fee AS asked FROM tender_bids)
    WHERE tender_ref IS NOT NULL AND company_name IS NOT NULL
)
SELECT tender_round, company, count(*) AS bids,
    count(*) FILTER (outcome = 'accepted') AS accepted, count(*) FILTER (outcome = 'rejected') AS rejected,
    coalesce(sum(mw) FILTER (outcome = 'accepted'), 0) AS accepted_mw,
    sum(fee) FILTER (is_priced) / sum(mw) FILTER (is_priced) AS fee_per_mw
FROM (SELECT *, outcome = 'accepted' AND fee IS NOT NULL AND mw > 0 AS is_priced FROM bids)
GROUP BY tender_round, company
