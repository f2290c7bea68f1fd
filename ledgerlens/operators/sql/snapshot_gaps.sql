-- Calendar months missing inside each application's current snapshot history.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY kpi_month, application_id ORDER BY loaded_at DESC) AS rn
        FROM loan_snapshots) WHERE rn = 1),
cur AS (
    SELECT l.*, p.area_id FROM latest l JOIN pos_outlets p ON p.pos_code = l.pos_cde),
idx AS (SELECT application_id, (kpi_month // 100) * 12 + kpi_month % 100 - 1 AS i FROM cur),
nxt AS (SELECT application_id, i, lead(i) OVER (PARTITION BY application_id ORDER BY i) AS j FROM idx),
gaps AS (SELECT application_id, i, j, unnest(range(i + 1, j)) AS g FROM nxt WHERE j - i > 1)
SELECT application_id, ((g // 12) * 100 + g % 12 + 1)::BIGINT AS missing_month,
       ((i // 12) * 100 + i % 12 + 1)::BIGINT AS previous_month,
       ((j // 12) * 100 + j % 12 + 1)::BIGINT AS next_month
FROM gaps
