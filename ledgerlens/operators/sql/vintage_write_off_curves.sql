-- Cumulative write-offs of each origination cohort by months on book.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY kpi_month, application_id ORDER BY loaded_at DESC) AS rn
        FROM loan_snapshots) WHERE rn = 1),
cur AS (
    SELECT l.*, (kpi_month // 100) * 12 + kpi_month % 100 AS idx
    FROM latest l JOIN pos_outlets p ON p.pos_code = l.pos_cde),
cohorts AS (
    SELECT application_id, min(kpi_month) AS cohort_month, min(idx) AS first_idx
    FROM cur WHERE psdn = 1 GROUP BY application_id),
sizes AS (
    SELECT cohort_month, first_idx, count(*) AS cohort_loans, coalesce(sum(outstanding_principal), 0) AS cohort_balance
    FROM cohorts JOIN cur USING (application_id) WHERE kpi_month = cohort_month GROUP BY ALL),
events AS (
    SELECT cohort_month, idx, write_off_balance_principal AS amount
    FROM cohorts JOIN cur USING (application_id) WHERE kpi_month = write_off_month),
grid AS (
    SELECT *, unnest(range(0, (SELECT max(idx) FROM cur) - first_idx + 1)) AS k FROM sizes)
SELECT g.cohort_month, k::INT AS months_on_book, cohort_loans, cohort_balance::DECIMAL(38,0) AS cohort_balance,
       coalesce(sum(amount), 0)::DECIMAL(38,0) AS cum_write_off,
       CASE WHEN cohort_balance <> 0 THEN 100.0 * coalesce(sum(amount), 0)::DOUBLE / cohort_balance END AS cum_write_off_pct
FROM grid g LEFT JOIN events e ON e.cohort_month = g.cohort_month AND e.idx <= g.first_idx + g.k
GROUP BY g.cohort_month, k, cohort_loans, cohort_balance
