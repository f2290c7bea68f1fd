-- Distinct ledger lines more than 20 times their account's mean absolute amount.
WITH l AS (SELECT DISTINCT source_file, line_no, account_code, amount FROM ledger_entries),
m AS (SELECT account_code, avg(abs(amount)::DOUBLE) AS mean_abs FROM l GROUP BY account_code)
SELECT source_file, line_no, account_code, amount, mean_abs, abs(amount) / mean_abs AS ratio
FROM l JOIN m USING (account_code) WHERE abs(amount) > 20 * mean_abs
