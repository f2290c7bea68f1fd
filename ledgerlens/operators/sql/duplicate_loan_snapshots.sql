-- Loan snapshot keys delivered in more than one row.
SELECT kpi_month, application_id, count(*) AS rows,
       count(DISTINCT loan_snapshots) AS distinct_versions,
       count(*) - count(DISTINCT loan_snapshots) AS exact_repeats,
       count(DISTINCT source_file) AS files
FROM loan_snapshots GROUP BY kpi_month, application_id HAVING count(*) > 1
