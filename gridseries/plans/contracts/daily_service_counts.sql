-- Contracts per service at daily steps from their starts.
SELECT ts,
    nullif(count(*) FILTER (service = 'FFR'), 0) AS ffr,
    nullif(count(*) FILTER (service = 'DCL'), 0) AS dcl,
    nullif(count(*) FILTER (service = 'DCH'), 0) AS dch,
    nullif(count(*) FILTER (service = 'DML'), 0) AS dml,
    nullif(count(*) FILTER (service = 'DMH'), 0) AS dmh,
    nullif(count(*) FILTER (service = 'DRL'), 0) AS drl,
    nullif(count(*) FILTER (service = 'DRH'), 0) AS drh,
    nullif(count(*) FILTER (service NOT IN ('FFR', 'DCL', 'DCH', 'DML', 'DMH', 'DRL', 'DRH')), 0) AS other_services
FROM (SELECT service, unnest(generate_series(start_ts, end_ts, INTERVAL 1 DAY)) AS ts FROM $contract_ledger)
WHERE service IS NOT NULL
GROUP BY ts
