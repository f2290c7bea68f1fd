-- Month-to-next-month debt-group transitions of current loans per area.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY kpi_month, application_id ORDER BY loaded_at DESC) AS rn
        FROM loan_snapshots) WHERE rn = 1),
cur AS (
    SELECT l.*, p.area_id FROM latest l JOIN pos_outlets p ON p.pos_code = l.pos_cde),
cm AS (SELECT *, (kpi_month // 100) * 12 + kpi_month % 100 - 1 AS idx FROM cur),
pairs AS (
    SELECT a.kpi_month, a.area_id, coalesce(a.max_bucket, 1)::INT AS from_bucket,
           CASE WHEN b.write_off_month IS NOT NULL AND b.write_off_month <= b.kpi_month THEN 'WO'
                ELSE CAST(coalesce(b.max_bucket, 1) AS VARCHAR) END AS to_state,
           a.outstanding_principal
    FROM cm a JOIN cm b ON a.application_id = b.application_id AND b.idx = a.idx + 1
    WHERE a.write_off_month IS NULL OR a.write_off_month > a.kpi_month)
SELECT kpi_month, area_id, from_bucket, to_state, count(*) AS loans,
       coalesce(sum(outstanding_principal), 0)::DECIMAL(38,0) AS balance,
       count(*) / sum(count(*)) OVER (PARTITION BY kpi_month, area_id, from_bucket) AS rate
FROM pairs GROUP BY kpi_month, area_id, from_bucket, to_state
