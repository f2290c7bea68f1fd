-- Nearest-rank percentiles of positive balances per area and month.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY kpi_month, application_id ORDER BY loaded_at DESC) AS rn
        FROM loan_snapshots) WHERE rn = 1),
cur AS (
    SELECT l.*, p.area_id FROM latest l JOIN pos_outlets p ON p.pos_code = l.pos_cde),
pos AS (
    SELECT kpi_month, area_id, outstanding_principal AS v,
           row_number() OVER (PARTITION BY kpi_month, area_id ORDER BY outstanding_principal) AS r,
           count(*) OVER (PARTITION BY kpi_month, area_id) AS n
    FROM cur WHERE outstanding_principal > 0)
SELECT kpi_month, area_id, any_value(n)::BIGINT AS loans,
       max(CASE WHEN r = greatest(1, ceil(0.5 * n)) THEN v END) AS p50,
       max(CASE WHEN r = greatest(1, ceil(0.9 * n)) THEN v END) AS p90,
       max(CASE WHEN r = greatest(1, ceil(0.99 * n)) THEN v END) AS p99
FROM pos GROUP BY kpi_month, area_id
