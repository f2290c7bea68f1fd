-- Top five POS by new customers per area and month, ties kept.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY kpi_month, application_id ORDER BY loaded_at DESC) AS rn
        FROM loan_snapshots) WHERE rn = 1),
cur AS (
    SELECT l.*, p.area_id FROM latest l JOIN pos_outlets p ON p.pos_code = l.pos_cde),
per_pos AS (
    SELECT kpi_month, area_id, pos_cde AS pos_code, coalesce(sum(psdn), 0)::BIGINT AS new_customers
    FROM cur GROUP BY ALL),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY kpi_month, area_id ORDER BY new_customers DESC)::BIGINT AS pos_rank
    FROM per_pos)
SELECT * FROM ranked WHERE pos_rank <= 5
