-- Per source file: raw, distinct and kept rows with balance or amount totals.
WITH v AS (
    SELECT kpi_month, application_id, loaded_at, any_value(source_file) AS sf, any_value(pos_cde) AS pos,
           any_value(outstanding_principal) AS op, count(*) AS copies
    FROM loan_snapshots GROUP BY kpi_month, application_id, loaded_at),
r AS (SELECT *, row_number() OVER (PARTITION BY kpi_month, application_id ORDER BY loaded_at DESC) = 1 AS latest FROM v),
k AS (SELECT r.*, r.latest AND p.pos_code IS NOT NULL AS kept FROM r LEFT JOIN pos_outlets p ON p.pos_code = r.pos),
loans AS (
    SELECT 'loan_snapshots' AS table_name, sf AS source_file, sum(copies)::BIGINT AS raw_rows,
           count(*) AS distinct_rows, count(*) FILTER (WHERE kept) AS kept_rows,
           coalesce(sum(op), 0)::DECIMAL(38,0) AS raw_total,
           coalesce(sum(op) FILTER (WHERE kept), 0)::DECIMAL(38,0) AS kept_total
    FROM k GROUP BY sf),
l AS (SELECT source_file, line_no, any_value(amount) AS amount, count(*) AS copies FROM ledger_entries GROUP BY ALL),
ledger AS (
    SELECT 'ledger_entries' AS table_name, source_file, sum(copies)::BIGINT, count(*), count(*),
           coalesce(sum(amount), 0)::DECIMAL(38,0), coalesce(sum(amount), 0)::DECIMAL(38,0)
    FROM l GROUP BY source_file)
SELECT * FROM loans UNION ALL SELECT * FROM ledger
