-- Current loans per point of sale and month.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY kpi_month, application_id ORDER BY loaded_at DESC) AS rn
        FROM loan_snapshots) WHERE rn = 1),
cur AS (
    SELECT l.*, p.area_id FROM latest l JOIN pos_outlets p ON p.pos_code = l.pos_cde)
SELECT kpi_month, pos_cde AS pos_code, area_id, count(*) AS loans,
       coalesce(sum(outstanding_principal), 0)::DECIMAL(38,0) AS balance,
       coalesce(sum(CASE WHEN coalesce(max_bucket, 1) IN (3, 4, 5) THEN outstanding_principal END), 0)::DECIMAL(38,0) AS bad_balance,
       CASE WHEN coalesce(sum(outstanding_principal), 0) = 0 THEN NULL
            ELSE 100.0 * coalesce(sum(CASE WHEN coalesce(max_bucket, 1) IN (3, 4, 5) THEN outstanding_principal END), 0)
                 / sum(outstanding_principal) END AS bad_share_pct,
       coalesce(sum(psdn), 0)::BIGINT AS new_customers
FROM cur GROUP BY kpi_month, pos_cde, area_id
