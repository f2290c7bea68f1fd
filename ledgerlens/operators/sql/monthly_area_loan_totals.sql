-- Current loans summed per month and area, by debt group (NULL bucket = 1).
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY kpi_month, application_id ORDER BY loaded_at DESC) AS rn
        FROM loan_snapshots) WHERE rn = 1),
cur AS (
    SELECT l.*, p.area_id FROM latest l JOIN pos_outlets p ON p.pos_code = l.pos_cde)
SELECT kpi_month, area_id, count(*) AS loans,
       coalesce(sum(outstanding_principal), 0)::DECIMAL(38,0) AS balance,
       coalesce(sum(CASE WHEN coalesce(max_bucket, 1) = 1 THEN outstanding_principal END), 0)::DECIMAL(38,0) AS bucket1_balance,
       coalesce(sum(CASE WHEN coalesce(max_bucket, 1) = 2 THEN outstanding_principal END), 0)::DECIMAL(38,0) AS bucket2_balance,
       coalesce(sum(CASE WHEN coalesce(max_bucket, 1) IN (2, 3, 4, 5) THEN outstanding_principal END), 0)::DECIMAL(38,0) AS overdue_balance,
       coalesce(sum(CASE WHEN coalesce(max_bucket, 1) IN (3, 4, 5) THEN outstanding_principal END), 0)::DECIMAL(38,0) AS bad_balance,
       coalesce(sum(psdn), 0)::BIGINT AS new_customers,
       coalesce(sum(CASE WHEN kpi_month = write_off_month THEN write_off_balance_principal END), 0)::DECIMAL(38,0) AS write_off_principal
FROM cur GROUP BY kpi_month, area_id
