-- Write-offs per area and month with their running total since January.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY kpi_month, application_id ORDER BY loaded_at DESC) AS rn
        FROM loan_snapshots) WHERE rn = 1),
cur AS (
    SELECT l.*, p.area_id FROM latest l JOIN pos_outlets p ON p.pos_code = l.pos_cde),
m AS (
    SELECT kpi_month, area_id,
           coalesce(sum(CASE WHEN kpi_month = write_off_month THEN write_off_balance_principal END), 0) AS w
    FROM cur GROUP BY ALL)
SELECT kpi_month, area_id, w::DECIMAL(38,0) AS month_write_offs,
       sum(w) OVER (PARTITION BY area_id, kpi_month // 100 ORDER BY kpi_month)::DECIMAL(38,0) AS ytd_write_offs
FROM m
