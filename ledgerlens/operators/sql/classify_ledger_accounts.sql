-- Each ledger account with the metric of its lowest-ordered matching rule.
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
SELECT a.account_code, m.metric_id, m.rule_order,
       count(*) AS lines, coalesce(sum(l.amount), 0)::DECIMAL(38,0) AS amount
FROM accounts a LEFT JOIN matched m USING (account_code) JOIN lines l USING (account_code)
GROUP BY a.account_code, m.metric_id, m.rule_order
