-- Whether each half-hour lies in a listed period or in one of its unit's awards.
WITH periods(opens, closes) AS (
    VALUES (DATE '2022-08-05', DATE '2022-08-31'), (DATE '2022-11-01', DATE '2022-11-30'),
        (DATE '2023-02-02', DATE '2023-02-28'), (DATE '2023-06-01', DATE '2023-07-01')
)
SELECT site_id, dataset, ts,
    (EXISTS (FROM periods WHERE ts BETWEEN opens AND closes))::INT AS in_dx,
    (EXISTS (FROM periods WHERE ts::DATE BETWEEN opens AND closes))::INT AS in_dx_whole_day,
    (EXISTS (FROM dc_awards AS a WHERE a.unit_name = b.unit_name AND ts BETWEEN delivery_start AND delivery_end))::INT
        AS under_award
FROM $prepare_base AS b
