-- Distinct ledger lines the report leaves out, with the first reason.
WITH lines AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM ledger_entries)
    WHERE rn = 1),
accounts AS (SELECT DISTINCT account_code FROM lines),
matched AS (
    SELECT a.account_code, arg_min(r.metric_id, r.rule_order) AS metric_id, min(r.rule_order) AS rule_order
    FROM accounts a JOIN account_rules r
      ON (lower(trim(r.match_kind)) = 'exact' AND CAST(a.account_code AS VARCHAR) = r.account_pattern)
      OR (lower(trim(r.match_kind)) = 'prefix' AND starts_with(CAST(a.account_code AS VARCHAR), r.account_pattern))
    GROUP BY a.account_code)
SELECT * FROM (
    SELECT l.source_file, l.line_no, l.transaction_date, l.account_code, l.analysis_code, l.amount,
           CASE WHEN length(l.analysis_code) < 9 THEN 'short_code'
                WHEN substr(l.analysis_code, 9, 1) NOT IN (SELECT id FROM sales_areas) THEN 'unknown_area'
                WHEN m.metric_id IS NULL THEN 'unmapped_account' END AS reason
    FROM lines l LEFT JOIN matched m USING (account_code))
WHERE reason IS NOT NULL
