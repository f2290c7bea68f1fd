-- YTD amount in millions per area and metric for 202305, before allocation.
WITH lines AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM ledger_entries)
    WHERE rn = 1),
accounts AS (SELECT DISTINCT account_code FROM lines),
matched AS (
    SELECT a.account_code, arg_min(r.metric_id, r.rule_order) AS metric_id, min(r.rule_order) AS rule_order
    FROM accounts a JOIN account_rules r
      ON (lower(trim(r.match_kind)) = 'exact' AND CAST(a.account_code AS VARCHAR) = r.account_pattern)
      OR (lower(trim(r.match_kind)) = 'prefix' AND starts_with(CAST(a.account_code AS VARCHAR), r.account_pattern))
    GROUP BY a.account_code),
kept AS (
    SELECT l.*, substr(l.analysis_code, 9, 1) AS area_id, m.metric_id
    FROM lines l JOIN matched m USING (account_code)
    WHERE length(l.analysis_code) >= 9 AND substr(l.analysis_code, 9, 1) IN (SELECT id FROM sales_areas))
SELECT area_id, metric_id::BIGINT AS metric_id, sum(amount) / 1000000.0 AS value, 202305::BIGINT AS yearmonth
FROM kept WHERE transaction_date >= DATE '2023-01-01' AND transaction_date < DATE '2023-06-01'
GROUP BY area_id, metric_id
