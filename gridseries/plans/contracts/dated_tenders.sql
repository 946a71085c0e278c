-- Tenders with their parsed first and last day.
SELECT *,
    CASE WHEN start_date SIMILAR TO '\d{5}' THEN TIMESTAMP '1899-12-30' + to_days(try_cast(start_date AS INT))
         WHEN start_date SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(start_date, '%d/%m/%Y') END AS start_ts,
    CASE WHEN end_date SIMILAR TO '\d{5}' THEN TIMESTAMP '1899-12-30' + to_days(try_cast(end_date AS INT))
         WHEN end_date SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(end_date, '%d/%m/%Y') END AS end_ts
FROM tender_bids
WHERE start_date IS NOT NULL
