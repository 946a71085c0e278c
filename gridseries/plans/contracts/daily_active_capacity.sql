-- Accepted MW in force at each midnight of the calendar.
SELECT midnight::DATE AS calendar_date,
    coalesce(sum(primary_02_mw), 0) AS primary_02_mw,
    coalesce(sum(primary_05_mw), 0) AS primary_05_mw,
    coalesce(sum(primary_08_mw), 0) AS primary_08_mw,
    coalesce(sum(secondary_02_mw), 0) AS secondary_02_mw,
    coalesce(sum(secondary_05_mw), 0) AS secondary_05_mw,
    coalesce(sum(high_02_mw), 0) AS high_02_mw,
    coalesce(sum(high_05_mw), 0) AS high_05_mw,
    coalesce(sum(dc_volume), 0) AS dc_volume
FROM generate_series(TIMESTAMP '2021-07-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY) AS calendar(midnight)
LEFT JOIN (SELECT * FROM $contract_ledger WHERE status = 'Accepted') ON start_ts <= midnight AND midnight <= end_ts
GROUP BY midnight
