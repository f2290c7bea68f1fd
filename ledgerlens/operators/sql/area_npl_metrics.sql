-- Bad debt, total debt, YTD write-offs and NPL ratio per area for 202305.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY kpi_month, application_id ORDER BY loaded_at DESC) AS rn
        FROM loan_snapshots) WHERE rn = 1),
cur AS (
    SELECT l.*, p.area_id FROM latest l JOIN pos_outlets p ON p.pos_code = l.pos_cde),
ytd AS (SELECT * FROM cur WHERE kpi_month BETWEEN 202301 AND 202305),
parts AS (
    SELECT area_id,
           sum(CASE WHEN kpi_month = 202305 AND coalesce(max_bucket, 1) IN (3, 4, 5) THEN outstanding_principal END) AS bad,
           count(CASE WHEN kpi_month = 202305 AND coalesce(max_bucket, 1) IN (3, 4, 5) THEN 1 END) AS n_bad,
           sum(CASE WHEN kpi_month = 202305 THEN outstanding_principal END) AS total,
           count(CASE WHEN kpi_month = 202305 THEN 1 END) AS n_total,
           sum(CASE WHEN kpi_month = write_off_month THEN write_off_balance_principal END) AS wo,
           count(CASE WHEN kpi_month = write_off_month THEN 1 END) AS n_wo
    FROM ytd GROUP BY area_id)
SELECT area_id, 48::BIGINT AS metric_id, bad::DOUBLE AS value, 202305::BIGINT AS yearmonth FROM parts WHERE n_bad > 0
UNION ALL SELECT area_id, 49, total::DOUBLE, 202305 FROM parts WHERE n_total > 0
UNION ALL SELECT area_id, 50, wo::DOUBLE, 202305 FROM parts WHERE n_wo > 0
UNION ALL SELECT area_id, 32,
    100.0 * (coalesce(bad, 0) + coalesce(wo, 0)) / (coalesce(total, 0) + coalesce(wo, 0)), 202305 FROM parts
