-- Rows loaded more than 7 days after their month ended, per feed and month.
WITH loans AS (
    SELECT DISTINCT 'loan_snapshots' AS table_name, kpi_month AS month, application_id, loaded_at FROM loan_snapshots),
lines AS (
    SELECT 'ledger_entries' AS table_name,
           (year(any_value(transaction_date)) * 100 + month(any_value(transaction_date)))::BIGINT AS month,
           any_value(loaded_at) AS loaded_at
    FROM ledger_entries GROUP BY source_file, line_no),
rows AS (
    SELECT table_name, month, loaded_at FROM loans UNION ALL SELECT table_name, month, loaded_at FROM lines),
timed AS (
    SELECT table_name, month,
           epoch_us(loaded_at) - epoch_us(make_timestamp(CAST(month / 100 AS BIGINT), CAST(month % 100 AS BIGINT), 1, 0, 0, 0) + INTERVAL 1 MONTH) AS delay
    FROM rows)
SELECT table_name, month, count(*) AS total_rows,
       count(CASE WHEN delay > 7 * 86400000000 THEN 1 END) AS late_rows,
       max(CASE WHEN delay > 7 * 86400000000 THEN floor(delay / 86400000000) END)::BIGINT AS max_days_late
FROM timed GROUP BY table_name, month
