-- Current snapshots taken in their own write-off month.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY kpi_month, application_id ORDER BY loaded_at DESC) AS rn
        FROM loan_snapshots) WHERE rn = 1),
cur AS (
    SELECT l.*, p.area_id FROM latest l JOIN pos_outlets p ON p.pos_code = l.pos_cde)
SELECT application_id, area_id, write_off_month, write_off_balance_principal
FROM cur WHERE kpi_month = write_off_month
