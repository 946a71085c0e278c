-- The ledger numbered in order of start. DuckDB puts nulls last.
SELECT row_number() OVER (ORDER BY start_ts, end_ts, unit_name, service, tender_ref, status) AS row_position,
    start_ts, end_ts, unit_name, service, tender_ref, status
FROM $contract_ledger
