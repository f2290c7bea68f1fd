-- Current loans per typed province (folded name match) and month.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY kpi_month, application_id ORDER BY loaded_at DESC) AS rn
        FROM loan_snapshots) WHERE rn = 1),
cur AS (
    SELECT l.*, p.area_id FROM latest l JOIN pos_outlets p ON p.pos_code = l.pos_cde),
prov AS (
    SELECT nfc_normalize(lower(trim(pos_city))) AS k, min(city_id) AS city_id FROM provinces GROUP BY 1),
withcity AS (
    SELECT c.*, p.city_id FROM cur c LEFT JOIN prov p ON p.k = nfc_normalize(lower(trim(nfc_normalize(c.pos_city)))))
SELECT kpi_month, city_id, count(*) AS loans,
       coalesce(sum(outstanding_principal), 0)::DECIMAL(38,0) AS balance,
       coalesce(sum(CASE WHEN coalesce(max_bucket, 1) IN (3, 4, 5) THEN outstanding_principal END), 0)::DECIMAL(38,0) AS bad_balance,
       CASE WHEN coalesce(sum(outstanding_principal), 0) = 0 THEN NULL
            ELSE 100.0 * coalesce(sum(CASE WHEN coalesce(max_bucket, 1) IN (3, 4, 5) THEN outstanding_principal END), 0)
                 / sum(outstanding_principal) END AS bad_share_pct
FROM withcity GROUP BY kpi_month, city_id
