-- First and final versions of loan snapshot keys delivered with different values.
WITH v AS (SELECT DISTINCT kpi_month, application_id, loaded_at, outstanding_principal, max_bucket FROM loan_snapshots),
r AS (
    SELECT *, row_number() OVER (PARTITION BY kpi_month, application_id ORDER BY loaded_at) AS rf,
           row_number() OVER (PARTITION BY kpi_month, application_id ORDER BY loaded_at DESC) AS rl,
           count(*) OVER (PARTITION BY kpi_month, application_id) AS versions
    FROM v)
SELECT f.kpi_month, f.application_id, f.versions, f.loaded_at AS first_loaded_at, l.loaded_at AS final_loaded_at,
       f.outstanding_principal AS first_balance, l.outstanding_principal AS final_balance,
       f.max_bucket AS first_bucket, l.max_bucket AS final_bucket,
       l.outstanding_principal - f.outstanding_principal AS balance_change
FROM r f JOIN r l ON f.kpi_month = l.kpi_month AND f.application_id = l.application_id
WHERE f.rf = 1 AND l.rl = 1 AND f.versions >= 2
